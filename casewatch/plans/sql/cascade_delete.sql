WITH withdrawn AS (
    SELECT report_id FROM reports SEMI JOIN withdrawals USING (safety_report_id)
), counts(table_name, rows_before, rows_removed) AS (
    SELECT 'reports', count(*), count(*) FILTER (report_id IN (FROM withdrawn)) FROM reports
    UNION ALL SELECT 'patients', count(*), count(*) FILTER (report_id IN (FROM withdrawn)) FROM patients
    UNION ALL SELECT 'drugs', count(*), count(*) FILTER (report_id IN (FROM withdrawn)) FROM drugs
    UNION ALL SELECT 'reactions', count(*), count(*) FILTER (report_id IN (FROM withdrawn)) FROM reactions
)
SELECT *, rows_before - rows_removed AS rows_after FROM counts
