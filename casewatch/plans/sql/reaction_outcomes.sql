WITH matched AS (
    SELECT w.slug, d.drug_role, r.*
    FROM drugs d
    JOIN reports r USING (report_id)
    JOIN watchlist w
      ON contains(lower(d.generic_name), lower(w.slug)) OR contains(lower(d.medicinal_product), lower(w.slug))
)
SELECT slug, reaction_term, count(*) AS n,
       count(*) FILTER (outcome = 'recovered') AS recovered,
       count(*) FILTER (outcome = 'recovering') AS recovering,
       count(*) FILTER (outcome = 'not_recovered') AS not_recovered,
       count(*) FILTER (outcome = 'recovered_with_sequelae') AS recovered_with_sequelae,
       count(*) FILTER (outcome = 'fatal') AS fatal,
       n - recovered - recovering - not_recovered - recovered_with_sequelae - fatal AS "unknown",
       fatal / nullif(n - "unknown", 0) AS fatal_share
FROM (SELECT DISTINCT slug, report_id FROM matched WHERE drug_role = '1') JOIN reactions USING (report_id)
WHERE reaction_term IS NOT NULL
GROUP BY slug, reaction_term
