WITH suspects AS (
    SELECT DISTINCT generic_name, r.*
    FROM drugs JOIN reports r USING (report_id)
    WHERE drug_role = '1' AND generic_name IS NOT NULL
), terms AS (
    SELECT DISTINCT report_id, reaction_term FROM reactions WHERE reaction_term IS NOT NULL
), cases AS (
    SELECT report_id, generic_name, reaction_term FROM suspects JOIN terms USING (report_id)
), fields AS (
    SELECT generic_name, reaction_term, a, with_name - a AS b, with_term - a AS c,
           total - with_name - with_term + a AS d, total
    FROM (SELECT generic_name, reaction_term, count(*) AS a FROM cases GROUP BY ALL)
    JOIN (SELECT generic_name, count(DISTINCT report_id) AS with_name FROM cases GROUP BY ALL) USING (generic_name)
    JOIN (SELECT reaction_term, count(DISTINCT report_id) AS with_term FROM cases GROUP BY ALL) USING (reaction_term),
         (SELECT count(DISTINCT report_id) AS total FROM cases)
    WHERE a >= 3
)
SELECT generic_name, reaction_term, a, b, c, d,
       a * (c + d) / nullif(c * (a + b), 0) AS prr,
       a * d / nullif(b * c, 0) AS ror,
       ror * exp(-1.96 * sqrt(1 / a + 1 / nullif(b, 0) + 1 / nullif(c, 0) + 1 / nullif(d, 0))) AS ror_lower,
       total * greatest(0, abs(a * d - b * c) - total / 2) ** 2
           / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0) AS chi_square,
       coalesce(a * (c + d) >= 2 * c * (a + b) AND chi_square >= 4, false) AS is_signal
FROM fields
