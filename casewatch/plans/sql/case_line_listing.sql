WITH patient AS (
    SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY patient_id) = 1
)
SELECT drug_id, reaction_id, safety_report_id, receipt_date, serious, medicinal_product, generic_name, reaction_term,
       reactions.outcome AS reaction_outcome, sex, age_years
FROM reports JOIN drugs USING (report_id) JOIN reactions USING (report_id) LEFT JOIN patient USING (report_id)
WHERE drug_role = '1'
