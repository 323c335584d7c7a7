WITH suspects AS (
    SELECT DISTINCT generic_name, r.*
    FROM drugs JOIN reports r USING (report_id)
    WHERE drug_role = '1' AND generic_name IS NOT NULL
), concomitant AS (
    SELECT DISTINCT report_id, generic_name AS co_drug FROM drugs WHERE drug_role = '2' AND generic_name IS NOT NULL
), edges AS (
    SELECT generic_name AS suspect_drug, co_drug, count(*) AS co_occurrences, count(*) FILTER (serious) AS serious_count
    FROM suspects JOIN concomitant USING (report_id)
    GROUP BY ALL
)
SELECT *, co_occurrences / (SELECT count(*) FROM suspects WHERE generic_name = suspect_drug) AS share FROM edges
