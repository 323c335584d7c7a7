WITH suspects AS (
    SELECT DISTINCT generic_name, r.*
    FROM drugs JOIN reports r USING (report_id)
    WHERE drug_role = '1' AND generic_name IS NOT NULL
), periods AS (
    SELECT unnest(range(min(year(receipt_date) * 4 + quarter(receipt_date) - 1),
                        max(year(receipt_date) * 4 + quarter(receipt_date)))) AS period
    FROM reports
), series AS (
    SELECT generic_name, period,
           count(*) FILTER (year(receipt_date) * 4 + quarter(receipt_date) - 1 = period) AS report_count
    FROM suspects, periods
    WHERE receipt_date IS NOT NULL
    GROUP BY ALL
)
SELECT generic_name, make_date(period // 4, period % 4 * 3 + 1, 1) AS quarter, report_count,
       avg(report_count) OVER year_before AS baseline, report_count / nullif(baseline, 0) AS ratio
FROM series
WINDOW year_before AS (PARTITION BY generic_name ORDER BY period ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER year_before = 4 AND report_count >= 5 AND report_count > 2 * baseline
