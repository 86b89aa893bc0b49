WITH $winners,
documents AS (
    SELECT file_name AS doc, file_name, run_date, payload
    FROM (FROM winners UNION ALL BY NAME FROM raw_feeds ANTI JOIN winners USING (file_name))
),
$parsed,
$feed_batches,
initial AS (FROM observations),
batches AS (FROM sound_batches),
$appended,
$summary
SELECT * FROM summary
