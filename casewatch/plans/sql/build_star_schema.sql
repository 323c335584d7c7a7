SELECT CAST(year(receipt_date) AS int) AS receipt_year, generic_name, drug_role,
       count(DISTINCT report_id) AS report_count,
       count(DISTINCT report_id) FILTER (WHERE serious) AS serious_count,
       count(DISTINCT report_id) FILTER (WHERE sex = 'female') AS female_count,
       count(DISTINCT reaction_term) AS distinct_terms
FROM reports
JOIN drugs USING (report_id)
LEFT JOIN (SELECT DISTINCT ON (report_id) * FROM patients ORDER BY patient_id) USING (report_id)
LEFT JOIN reactions USING (report_id)
GROUP BY ALL
