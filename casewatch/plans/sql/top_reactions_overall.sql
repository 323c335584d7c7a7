WITH leading_terms AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, reaction_term)::INT AS rank,
           array_to_string(list_transform(regexp_extract_all(reaction_term, '\pL+|\PL+'),
                           lambda run: upper(run[1]) || lower(run[2:])), '') AS reaction,
           count(*) AS count,
           round_even(10000 * count(*) / (SELECT count(*) FROM reports), 0) / 100 AS pct
    FROM reports JOIN drugs USING (report_id) JOIN reactions USING (report_id)
    WHERE drug_role = '1' AND reaction_term IS NOT NULL
    GROUP BY reaction_term
    QUALIFY rank <= 10
)
SELECT * FROM leading_terms
