WITH overall AS (
    SELECT count(DISTINCT report_id) AS total_reports,
           count(DISTINCT report_id) FILTER (serious) AS serious_reports,
           count(DISTINCT report_id) FILTER (serious_death) AS death_reports,
           ((2000 * serious_reports + total_reports) // nullif(2 * total_reports, 0))::DOUBLE / 10 AS pct_serious
    FROM reports JOIN drugs USING (report_id)
)
SELECT *, (SELECT count(*) FROM reports) AS all_reports FROM overall
