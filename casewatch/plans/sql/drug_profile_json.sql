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
), leading_reactions AS (
    SELECT slug, row_number() OVER (PARTITION BY slug ORDER BY count(*) DESC, reaction_term)::INT AS rank,
           reaction_term, count(*) AS n
    FROM matched JOIN reactions USING (report_id)
    WHERE drug_role = '1' AND reaction_term IS NOT NULL
    GROUP BY slug, reaction_term
    QUALIFY rank <= 15
), leading_comeds AS (
    SELECT slug,
           row_number() OVER (PARTITION BY slug ORDER BY count(DISTINCT report_id) DESC, generic_name)::INT AS rank,
           generic_name AS co_drug, count(DISTINCT report_id) AS co_occurrences
    FROM matched m JOIN drugs d USING (report_id)
    WHERE m.drug_role = '1' AND d.drug_role = '2' AND generic_name IS NOT NULL
    GROUP BY slug, generic_name
    QUALIFY rank <= 12
), quarters AS (
    SELECT slug, date_trunc('quarter', receipt_date)::DATE AS quarter, count(*) AS n
    FROM matched
    WHERE drug_role = '1' AND receipt_date IS NOT NULL
    GROUP BY ALL
)
SELECT slug, total_reports, serious_reports, death_reports, pct_serious,
       coalesce((SELECT list(struct_pack(reaction_term, n) ORDER BY rank)
                 FROM leading_reactions WHERE slug = k.slug), []) AS reactions,
       coalesce((SELECT list(struct_pack(co_drug, co_occurrences) ORDER BY rank)
                 FROM leading_comeds WHERE slug = k.slug), []) AS comeds,
       coalesce((SELECT list(struct_pack(quarter, n) ORDER BY quarter)
       FROM quarters WHERE slug = k.slug), []) AS timeline
FROM kpis k
