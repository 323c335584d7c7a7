WITH gaps AS (
    SELECT year(receipt_date)::INT AS receipt_year, reporter_country,
           report_id NOT IN (SELECT report_id FROM patients WHERE age_years IS NOT NULL) AS age,
           report_id NOT IN (SELECT report_id FROM patients WHERE weight_kg IS NOT NULL) AS weight,
           report_id NOT IN (SELECT report_id FROM patients WHERE patients.sex IN ('male', 'female')) AS sex,
           report_id NOT IN (SELECT report_id FROM drugs WHERE drug_role = '1' AND generic_name != '') AS suspect,
           report_id NOT IN (SELECT report_id FROM reactions WHERE reaction_term != '') AS reaction
    FROM reports
)
SELECT receipt_year, reporter_country, count(*) AS report_count, count(*) FILTER (age) AS no_age,
       count(*) FILTER (weight) AS no_weight, count(*) FILTER (sex) AS no_sex, count(*) FILTER (suspect) AS no_suspect,
       count(*) FILTER (reaction) AS no_reaction,
       count(*) FILTER (NOT (age OR weight OR sex OR suspect OR reaction)) AS complete_reports
FROM gaps
GROUP BY ALL
