WITH matched AS (
    SELECT w.slug, d.drug_role, r.*
    FROM drugs d
    JOIN reports r USING (report_id)
    JOIN watchlist w
      ON contains(lower(d.generic_name), lower(w.slug)) OR contains(lower(d.medicinal_product), lower(w.slug))
)
SELECT slug, ['both', 'country', 'reporter', 'total'][1 + grouping(reporter_country, reporter_qualification)] AS grain,
       reporter_country, reporter_qualification, count(DISTINCT report_id) AS report_count,
       count(DISTINCT report_id) FILTER (serious) AS serious_count,
       count(DISTINCT report_id) FILTER (serious_death) AS death_count
FROM matched
GROUP BY slug, CUBE (reporter_country, reporter_qualification)
