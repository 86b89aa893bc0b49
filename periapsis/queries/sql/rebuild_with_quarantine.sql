WITH $parsed_lake,
$feed_batches,
initial AS (FROM observations WHERE false),
batches AS (FROM day_batches),
$appended
SELECT * FROM table_rows
