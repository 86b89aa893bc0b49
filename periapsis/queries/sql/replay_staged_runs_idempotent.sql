WITH $staged_batches,
batches AS (SELECT * EXCLUDE (run_id) FROM staged),
$merged
SELECT * FROM table_rows
