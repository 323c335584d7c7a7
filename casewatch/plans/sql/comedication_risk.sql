WITH suspects AS (
    SELECT DISTINCT generic_name, r.*
    FROM drugs JOIN reports r USING (report_id)
    WHERE drug_role = '1' AND generic_name IS NOT NULL AND serious IS NOT NULL
), concomitant AS (
    SELECT DISTINCT report_id, generic_name AS co_drug FROM drugs WHERE drug_role = '2' AND generic_name IS NOT NULL
), edges AS (
    SELECT generic_name AS suspect_drug, co_drug, count(*) AS co_occurrences, count(*) FILTER (serious) AS serious_count
    FROM suspects JOIN concomitant USING (report_id)
    GROUP BY ALL
)
SELECT suspect_drug, co_drug, co_occurrences AS with_reports, serious_count AS with_serious,
       total - with_reports AS without_reports, total_serious - with_serious AS without_serious,
       (with_serious / with_reports) / (nullif(without_serious, 0) / without_reports) AS risk_ratio
FROM edges
JOIN (SELECT generic_name AS suspect_drug, count(*) AS total, count(*) FILTER (serious) AS total_serious
      FROM suspects GROUP BY ALL) USING (suspect_drug)
WHERE suspect_drug != co_drug AND co_occurrences >= 5
