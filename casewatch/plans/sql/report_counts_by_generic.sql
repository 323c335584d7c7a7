SELECT generic_name, count(DISTINCT report_id) AS report_count,
       count(DISTINCT report_id) FILTER (serious) AS serious_count
FROM drugs JOIN reports USING (report_id)
WHERE drug_role = '1'
GROUP BY ALL
