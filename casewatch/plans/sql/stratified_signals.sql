WITH suspects AS (
    SELECT DISTINCT generic_name, r.*
    FROM drugs JOIN reports r USING (report_id)
    WHERE drug_role = '1' AND generic_name IS NOT NULL
), terms AS (
    SELECT DISTINCT report_id, reaction_term FROM reactions WHERE reaction_term IS NOT NULL
), patient AS (
    SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY patient_id) = 1
), cases AS (
    SELECT report_id, generic_name, reaction_term,
           unnest(['all', concat(if(sex IN ('male', 'female'), sex, 'other'), age_years < 18, age_years < 65)])
               AS stratum
    FROM suspects JOIN terms USING (report_id) LEFT JOIN patient USING (report_id)
), pairs AS (
    SELECT generic_name, reaction_term, count(DISTINCT report_id) AS case_count
    FROM cases GROUP BY ALL HAVING case_count >= 3
), fields AS (
    SELECT generic_name, reaction_term, case_count, stratum, n, coalesce(with_both, 0) AS a,
           coalesce(with_name, 0) - a AS b, coalesce(with_term, 0) - a AS c, n - a - b - c AS d
    FROM (SELECT * FROM pairs, (SELECT stratum, count(DISTINCT report_id) AS n FROM cases GROUP BY ALL))
    LEFT JOIN (SELECT generic_name, reaction_term, stratum, count(*) AS with_both FROM cases GROUP BY ALL)
        USING (generic_name, reaction_term, stratum)
    LEFT JOIN (SELECT generic_name, stratum, count(DISTINCT report_id) AS with_name FROM cases GROUP BY ALL)
        USING (generic_name, stratum)
    LEFT JOIN (SELECT reaction_term, stratum, count(DISTINCT report_id) AS with_term FROM cases GROUP BY ALL)
        USING (reaction_term, stratum)
)
SELECT generic_name, reaction_term, case_count,
       sum(a * d / n) FILTER (stratum = 'all') / nullif(sum(b * c / n) FILTER (stratum = 'all'), 0) AS crude_ror,
       sum(a * d / n) FILTER (stratum != 'all') / nullif(sum(b * c / n) FILTER (stratum != 'all'), 0) AS adjusted_ror
FROM fields
GROUP BY ALL
