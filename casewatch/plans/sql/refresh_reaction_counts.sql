SELECT generic_name, reaction_term, count(*) AS n, count(DISTINCT report_id) AS report_count
FROM reports
JOIN drugs USING (report_id)
JOIN reactions USING (report_id)
ANTI JOIN withdrawals USING (safety_report_id)
WHERE drug_role = '1' AND generic_name IS NOT NULL AND reaction_term IS NOT NULL
GROUP BY ALL
