WITH found AS (
    SELECT 'period' AS request, * FROM reports WHERE receipt_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
    UNION ALL
    SELECT 'ids', * FROM reports WHERE safety_report_id IN (SELECT safety_report_id FROM withdrawals)
), drug_lists AS (
    SELECT report_id,
           list(struct_pack(medicinal_product, generic_name, manufacturer_name, drug_role, indication)
                ORDER BY drug_id) AS entries
    FROM drugs GROUP BY report_id
), reaction_lists AS (
    SELECT report_id, list(struct_pack(reaction_term, outcome) ORDER BY reaction_id) AS entries
    FROM reactions GROUP BY report_id
)
SELECT request, report_id, safety_report_id, receipt_date, serious, serious_death, sex, age_years, weight_kg,
       coalesce(drug_lists.entries, []) AS drugs, coalesce(reaction_lists.entries, []) AS reactions
FROM found
LEFT JOIN (SELECT DISTINCT ON (report_id) * FROM patients ORDER BY patient_id) USING (report_id)
LEFT JOIN drug_lists USING (report_id)
LEFT JOIN reaction_lists USING (report_id)
