WITH reported AS (
    SELECT DISTINCT manufacturer_name, generic_name, report_id, serious,
           date_trunc('quarter', receipt_date) AS reported_in
    FROM drugs JOIN reports USING (report_id)
    WHERE drug_role = '1' AND manufacturer_name IS NOT NULL AND generic_name IS NOT NULL AND receipt_date IS NOT NULL
), calendar AS (
    SELECT manufacturer_name, generic_name,
           unnest(generate_series(min(reported_in), max(reported_in), INTERVAL 3 MONTH))::DATE AS quarter
    FROM reported
    GROUP BY manufacturer_name, generic_name
)
SELECT manufacturer_name, generic_name, quarter,
       count(*) FILTER (reported_in = quarter) AS report_count,
       count(*) FILTER (reported_in = quarter AND serious) AS serious_count,
       count(*) FILTER (reported_in <= quarter) AS cumulative_reports,
       count(*) FILTER (reported_in <= quarter AND serious) AS cumulative_serious
FROM calendar JOIN reported USING (manufacturer_name, generic_name)
GROUP BY ALL
