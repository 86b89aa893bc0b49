$staged_batches,
initial AS (FROM observations),
batches AS (SELECT * EXCLUDE (run_id) FROM staged),
$appended
