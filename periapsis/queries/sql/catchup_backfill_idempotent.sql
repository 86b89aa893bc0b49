WITH $parsed_lake,
$feed_batches,
batches AS (FROM sound_batches),
$merged
SELECT * FROM table_rows
