WITH matched AS (
    SELECT w.slug, d.drug_role, r.*
    FROM drugs d
    JOIN reports r USING (report_id)
    JOIN watchlist w
      ON contains(lower(d.generic_name), lower(w.slug)) OR contains(lower(d.medicinal_product), lower(w.slug))
), quarters AS (
    SELECT slug, date_trunc('quarter', receipt_date)::DATE AS quarter, count(*) AS n
    FROM matched
    WHERE drug_role = '1' AND receipt_date IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM quarters
