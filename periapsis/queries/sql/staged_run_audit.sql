WITH $staged_batches,
loads AS (SELECT DISTINCT run_id, run_date, run_order FROM staged),
lives AS (
    SELECT *, (
        SELECT min(run_order) FROM loads WHERE run_date = written.observation_date AND run_order > written.born
    ) AS died
    FROM (SELECT 0 AS born, observation_date FROM observations UNION ALL SELECT run_order, observation_date FROM staged)
        AS written
)
SELECT run_id, run_date,
       count(*) FILTER (died = run_order) AS deleted_rows,
       count(*) FILTER (born = run_order AND observation_date = run_date) AS on_date_rows,
       count(*) FILTER (born = run_order AND observation_date != run_date) AS off_date_rows,
       count(*) FILTER (born = run_order AND observation_date IS NULL) AS null_date_rows,
       count(*) FILTER (died IS NULL OR died > run_order) AS table_rows_after,
       count(*) FILTER (born = run_order AND died IS NULL) AS surviving_rows
FROM loads JOIN lives ON born <= run_order GROUP BY run_id, run_date
