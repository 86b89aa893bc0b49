-- `table_rows`: the `initial` rows after each run in `batches` has deleted its date and appended its rows.
table_rows AS (
    SELECT * FROM initial WHERE NOT EXISTS (FROM batches AS run WHERE run.run_date = initial.observation_date)
    UNION ALL BY NAME
    SELECT * EXCLUDE (run_date, run_order) FROM batches
    WHERE NOT EXISTS (
        FROM (SELECT DISTINCT run_date, run_order FROM batches) AS run
        WHERE run.run_date = batches.observation_date AND run.run_order > batches.run_order
    )
)
