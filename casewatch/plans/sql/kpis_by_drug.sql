WITH matched AS (
    SELECT w.slug, d.drug_role, r.*
    FROM drugs d
    JOIN reports r USING (report_id)
    JOIN watchlist w
      ON contains(lower(d.generic_name), lower(w.slug)) OR contains(lower(d.medicinal_product), lower(w.slug))
), kpis AS (
    SELECT ord, slug, coalesce(label, slug) AS label,
           count(DISTINCT report_id) AS total_reports,
           count(DISTINCT report_id) FILTER (serious) AS serious_reports,
           count(DISTINCT report_id) FILTER (serious_death) AS death_reports,
           ((2000 * serious_reports + total_reports) // nullif(2 * total_reports, 0))::DOUBLE / 10 AS pct_serious
    FROM watchlist LEFT JOIN matched USING (slug)
    GROUP BY ord, slug, watchlist.label
)
SELECT slug, total_reports, serious_reports, death_reports, pct_serious FROM kpis
