SELECT etl_run_id, drug_name, status, rows_loaded, coalesce(n, 0) AS stored_reports,
       if(status = 'complete', rows_extracted - rows_loaded - rows_skipped, NULL) AS implied_errors,
       CASE WHEN etl_runs.etl_run_id IS NULL THEN 'unlogged' WHEN status != 'complete' THEN 'unfinished'
            WHEN rows_loaded != stored_reports THEN 'mismatch' ELSE 'ok' END AS verdict
FROM etl_runs FULL JOIN (SELECT etl_run_id, count(*) AS n FROM reports GROUP BY ALL) USING (etl_run_id)
