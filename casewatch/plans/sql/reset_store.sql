WITH counts(table_name, rows_before, column_names) AS (
    SELECT 'etl_runs', count(*), (SELECT list(column_name) FROM (DESCRIBE etl_runs)) FROM etl_runs
    UNION ALL SELECT 'reports', count(*), (SELECT list(column_name) FROM (DESCRIBE reports)) FROM reports
    UNION ALL SELECT 'patients', count(*), (SELECT list(column_name) FROM (DESCRIBE patients)) FROM patients
    UNION ALL SELECT 'drugs', count(*), (SELECT list(column_name) FROM (DESCRIBE drugs)) FROM drugs
    UNION ALL SELECT 'reactions', count(*), (SELECT list(column_name) FROM (DESCRIBE reactions)) FROM reactions
)
SELECT table_name, rows_before, 0::BIGINT AS rows_after, column_names FROM counts
