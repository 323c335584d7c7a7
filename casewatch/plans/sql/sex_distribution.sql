WITH matched AS (
    SELECT w.slug, d.drug_role, r.*
    FROM drugs d
    JOIN reports r USING (report_id)
    JOIN watchlist w
      ON contains(lower(d.generic_name), lower(w.slug)) OR contains(lower(d.medicinal_product), lower(w.slug))
), sexes AS (
    SELECT slug, coalesce(p.sex, 'unknown') AS sex, count(*) AS n
    FROM matched JOIN patients p USING (report_id)
    WHERE drug_role = '1'
    GROUP BY slug, p.sex
)
SELECT * FROM sexes
