WITH rules(table_name, column_name, kind, rows_checked, violations) AS (
    SELECT 'etl_runs', 'etl_run_id', 'unique', count(*), count(etl_run_id) - count(DISTINCT etl_run_id)
    FROM etl_runs UNION ALL
    SELECT 'reports', 'report_id', 'unique', count(*), count(report_id) - count(DISTINCT report_id)
    FROM reports UNION ALL
    SELECT 'patients', 'patient_id', 'unique', count(*), count(patient_id) - count(DISTINCT patient_id)
    FROM patients UNION ALL
    SELECT 'drugs', 'drug_id', 'unique', count(*), count(drug_id) - count(DISTINCT drug_id)
    FROM drugs UNION ALL
    SELECT 'reactions', 'reaction_id', 'unique', count(*), count(reaction_id) - count(DISTINCT reaction_id)
    FROM reactions UNION ALL
    SELECT 'reports', 'safety_report_id', 'unique', count(*), count(safety_report_id) - count(DISTINCT safety_report_id)
    FROM reports UNION ALL
    SELECT 'reports', 'safety_report_id', 'not_null', count(*), count(*) - count(safety_report_id)
    FROM reports UNION ALL
    SELECT 'etl_runs', 'drug_name', 'not_null', count(*), count(*) - count(drug_name)
    FROM etl_runs UNION ALL
    SELECT 'etl_runs', 'status', 'not_null', count(*), count(*) - count(status)
    FROM etl_runs UNION ALL
    SELECT 'patients', 'report_id', 'not_null', count(*), count(*) - count(report_id)
    FROM patients UNION ALL
    SELECT 'drugs', 'report_id', 'not_null', count(*), count(*) - count(report_id)
    FROM drugs UNION ALL
    SELECT 'reactions', 'report_id', 'not_null', count(*), count(*) - count(report_id)
    FROM reactions UNION ALL
    SELECT 'patients', 'report_id', 'foreign_key', count(*),
        count(report_id) FILTER ((report_id IN (SELECT report_id FROM reports)) IS NOT TRUE)
    FROM patients UNION ALL
    SELECT 'drugs', 'report_id', 'foreign_key', count(*),
        count(report_id) FILTER ((report_id IN (SELECT report_id FROM reports)) IS NOT TRUE)
    FROM drugs UNION ALL
    SELECT 'reactions', 'report_id', 'foreign_key', count(*),
        count(report_id) FILTER ((report_id IN (SELECT report_id FROM reports)) IS NOT TRUE)
    FROM reactions UNION ALL
    SELECT 'reports', 'etl_run_id', 'foreign_key', count(*),
        count(etl_run_id) FILTER ((etl_run_id IN (SELECT etl_run_id FROM etl_runs)) IS NOT TRUE)
    FROM reports
)
SELECT * FROM rules
