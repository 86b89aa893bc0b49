runs AS (SELECT run_id, run_date, row_number() OVER (ORDER BY queued_at, run_id) AS run_order FROM load_runs),
staged AS (SELECT * EXCLUDE (record_id) FROM runs JOIN staged_records USING (run_id))
