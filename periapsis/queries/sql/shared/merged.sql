-- `table_rows`: as with appending, but a row of another date is left out if its approach is there before its run.
last_runs AS (SELECT run_date AS observation_date, max(run_order) AS last_order FROM batches GROUP BY ALL),
kept AS (SELECT * FROM observations ANTI JOIN last_runs USING (observation_date)),
offered AS (
    SELECT batches.* FROM batches LEFT JOIN last_runs USING (observation_date)
    WHERE last_order IS NULL OR run_order >= last_order
),
table_rows AS (
    SELECT * FROM kept
    UNION ALL BY NAME
    SELECT * EXCLUDE (run_date, run_order) FROM offered
    WHERE observation_date = run_date OR NOT EXISTS (
        FROM (FROM kept UNION ALL BY NAME FROM offered) AS other
        WHERE other.neo_id IS NOT DISTINCT FROM offered.neo_id
          AND other.observation_date IS NOT DISTINCT FROM offered.observation_date
          AND other.epoch_close_approach IS NOT DISTINCT FROM offered.epoch_close_approach
          AND (other.run_order IS NULL OR other.run_order < offered.run_order)
    )
)
