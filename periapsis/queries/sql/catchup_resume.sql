WITH $parsed_lake,
$feed_batches,
initial AS (FROM observations),
batches AS (
    SELECT * FROM sound_batches
    WHERE run_date BETWEEN DATE '2025-10-28' AND DATE '2025-12-07'
      AND run_date NOT IN (SELECT run_date FROM load_runs WHERE state = 'success')
),
$appended
SELECT * FROM table_rows
