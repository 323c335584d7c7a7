SELECT year(receive_date)::INT AS receive_year, reporter_qualification, count(*) AS report_count,
       count(*) FILTER (days < 0) AS negative_lags, count(*) FILTER (days > 0) AS followed_up,
       avg(days) FILTER (days > 0) AS mean_days,
       (list(days ORDER BY days) FILTER (days > 0))[(followed_up + 1) // 2] AS median_days,
       (list(days ORDER BY days) FILTER (days > 0))[(9 * followed_up + 9) // 10] AS p90_days
FROM (SELECT *, (receipt_date - receive_date)::INT AS days FROM reports)
WHERE days IS NOT NULL
GROUP BY 1, 2
