SELECT generic_name, indication, count(DISTINCT report_id) AS report_count,
       count(DISTINCT report_id) FILTER (serious) AS serious_count
FROM drugs JOIN reports USING (report_id)
WHERE drug_role = '1' AND year(receipt_date) BETWEEN 2020 AND 2024
GROUP BY ALL
