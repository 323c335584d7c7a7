WITH newest AS (
    SELECT row_number() OVER (ORDER BY receipt_date DESC, safety_report_id, drug_id, reaction_id)::INT AS rank,
           if(medicinal_product = '', '—',
              array_to_string(list_transform(regexp_extract_all(medicinal_product, '\pL+|\PL+'),
                              lambda run: upper(run[1]) || lower(run[2:])), '')) AS drug,
           if(reaction_term = '', '—',
              array_to_string(list_transform(regexp_extract_all(reaction_term, '\pL+|\PL+'),
                              lambda run: upper(run[1]) || lower(run[2:])), '')) AS reaction,
           receipt_date::VARCHAR AS date, serious IS TRUE AS serious, serious_death IS TRUE AS fatal,
           NULL::VARCHAR AS outcome
    FROM reports JOIN drugs USING (report_id) JOIN reactions USING (report_id)
    WHERE drug_role = '1' AND receipt_date IS NOT NULL AND medicinal_product IS NOT NULL AND reaction_term IS NOT NULL
    QUALIFY rank <= 8
)
SELECT * FROM newest
