WITH suspects AS (
    SELECT DISTINCT generic_name, r.*
    FROM drugs JOIN reports r USING (report_id)
    WHERE drug_role = '1' AND generic_name IS NOT NULL
), terms AS (
    SELECT DISTINCT report_id, reaction_term FROM reactions WHERE reaction_term IS NOT NULL
), cases AS (
    SELECT report_id, generic_name, reaction_term, date_trunc('quarter', receipt_date)::DATE AS quarter
    FROM suspects JOIN terms USING (report_id)
    WHERE receipt_date IS NOT NULL
), by_pair AS (
    SELECT generic_name, reaction_term, quarter,
           (sum(count(*)) OVER (PARTITION BY generic_name, reaction_term ORDER BY quarter))::BIGINT AS a
    FROM cases GROUP BY 1, 2, 3
), by_name AS (
    SELECT generic_name, quarter,
           sum(count(DISTINCT report_id)) OVER (PARTITION BY generic_name ORDER BY quarter) AS a_b
    FROM cases GROUP BY 1, 2
), by_term AS (
    SELECT reaction_term, quarter,
           sum(count(DISTINCT report_id)) OVER (PARTITION BY reaction_term ORDER BY quarter) AS a_c
    FROM cases GROUP BY 1, 2
), by_quarter AS (
    SELECT quarter, sum(count(DISTINCT report_id)) OVER (ORDER BY quarter) AS total FROM cases GROUP BY 1
), tests AS (
    SELECT *, a >= 3 AND a * (total - a_b) >= 2 * (a_c - a) * a_b AS passes
    FROM by_pair
    JOIN by_name USING (generic_name, quarter)
    JOIN by_term USING (reaction_term, quarter)
    JOIN by_quarter USING (quarter)
)
SELECT generic_name, reaction_term, min(quarter) FILTER (passes) AS onset_quarter,
       arg_min(a, quarter) FILTER (passes) AS cases_at_onset, arg_max(a, quarter) AS cases_total,
       arg_max(passes, quarter) AS still_signal
FROM tests
GROUP BY ALL
HAVING bool_or(passes)
