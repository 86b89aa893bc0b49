WITH $parsed_lake,
$feed_batches,
initial AS (FROM observations),
batches AS (FROM sound_batches),
$appended
SELECT * FROM table_rows
