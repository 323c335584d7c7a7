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
), lines AS (
    SELECT generic_name, sum(report_count)::BIGINT AS history_reports, avg(report_count) AS level,
           avg(period) AS middle,
           if(count(*) > 1, regr_slope(report_count, period), 0) AS slope,
           unnest(range(max(period) + 1, max(period) + 5)) AS ahead
    FROM series
    GROUP BY generic_name
)
SELECT generic_name, make_date(ahead // 4, ahead % 4 * 3 + 1, 1) AS quarter, history_reports,
       greatest(0, level + slope * (ahead - middle)) AS forecast
FROM lines
