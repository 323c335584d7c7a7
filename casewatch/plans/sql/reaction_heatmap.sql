SELECT generic_name, reaction_term, count(*) AS n
FROM reports JOIN drugs USING (report_id) JOIN reactions USING (report_id)
WHERE drug_role = '1' AND reaction_term IN (
    SELECT reaction_term FROM reactions GROUP BY ALL ORDER BY count(reaction_term) DESC, reaction_term LIMIT 10)
GROUP BY ALL
