WITH matched AS (
    SELECT w.slug, d.drug_role, r.*
    FROM drugs d
    JOIN reports r USING (report_id)
    JOIN watchlist w
      ON contains(lower(d.generic_name), lower(w.slug)) OR contains(lower(d.medicinal_product), lower(w.slug))
)
SELECT slug, safety_report_id, count(*) AS matching_rows, count(*) FILTER (drug_role = '1') AS suspect_rows,
       count(*) FILTER (drug_role = '2') AS concomitant_rows, count(*) FILTER (drug_role = '3') AS interacting_rows
FROM matched
GROUP BY slug, report_id, safety_report_id
