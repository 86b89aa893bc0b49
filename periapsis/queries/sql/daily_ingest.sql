WITH fetched AS (
    SELECT * FROM feed_responses WHERE run_date = DATE '2025-10-28' AND http_status = 200 AND json_valid(payload)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, response_id DESC) = 1
),
documents AS (
    SELECT file_name AS doc, file_name, run_date, payload
    FROM (FROM fetched UNION ALL BY NAME FROM raw_feeds ANTI JOIN fetched USING (file_name))
    WHERE run_date = DATE '2025-10-28'
),
$parsed,
$feed_batches,
initial AS (FROM observations),
batches AS (FROM sound_batches),
$appended
SELECT * FROM table_rows
