WITH matched AS (
    SELECT w.slug, d.drug_role, r.*
    FROM drugs d
    JOIN reports r USING (report_id)
    JOIN watchlist w
      ON contains(lower(d.generic_name), lower(w.slug)) OR contains(lower(d.medicinal_product), lower(w.slug))
), patient AS (
    SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY patient_id) = 1
)
SELECT slug, if(p.sex IN ('male', 'female'), p.sex, 'unknown') AS sex,
       CASE WHEN age_years IS NULL OR age_years NOT BETWEEN 0 AND 120 THEN 'unknown'
            WHEN age_years >= 65 THEN '65+' WHEN age_years >= 18 THEN '18-64' ELSE '0-17' END AS age_band,
       count(DISTINCT report_id) AS report_count,
       count(DISTINCT report_id) FILTER (m.serious) AS serious,
       count(DISTINCT report_id) FILTER (m.serious_death) AS serious_death,
       count(DISTINCT report_id) FILTER (m.serious_hospitalization) AS serious_hospitalization,
       count(DISTINCT report_id) FILTER (m.serious_lifethreat) AS serious_lifethreat,
       count(DISTINCT report_id) FILTER (m.serious_disability) AS serious_disability,
       count(DISTINCT report_id) FILTER (m.serious_congenital) AS serious_congenital,
       count(DISTINCT report_id) FILTER (m.serious_other) AS serious_other
FROM matched m LEFT JOIN patient p USING (report_id)
WHERE drug_role = '1'
GROUP BY 1, 2, 3
