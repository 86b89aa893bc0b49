SELECT run_date AS execution_date, count(*) AS runs, last(run_id ORDER BY queued_at, run_id) AS last_run_id,
       last(state ORDER BY queued_at, run_id) AS last_state
FROM load_runs ANTI JOIN observations ON run_date = observation_date GROUP BY run_date
