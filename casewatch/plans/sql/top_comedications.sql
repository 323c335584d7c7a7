WITH matched AS (
    SELECT w.slug, d.drug_role, r.*
    FROM drugs d
    JOIN reports r USING (report_id)
    JOIN watchlist w
      ON contains(lower(d.generic_name), lower(w.slug)) OR contains(lower(d.medicinal_product), lower(w.slug))
), leading_comeds AS (
    SELECT slug,
           row_number() OVER (PARTITION BY slug ORDER BY count(DISTINCT report_id) DESC, generic_name)::INT AS rank,
           generic_name AS co_drug, count(DISTINCT report_id) AS co_occurrences
    FROM matched m JOIN drugs d USING (report_id)
    WHERE m.drug_role = '1' AND d.drug_role = '2' AND generic_name IS NOT NULL
    GROUP BY slug, generic_name
    QUALIFY rank <= 12
)
SELECT * FROM leading_comeds
