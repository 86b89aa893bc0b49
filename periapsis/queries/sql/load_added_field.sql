WITH $parsed_lake,
$orbit_classes,
$feed_batches,
initial AS (FROM classed),
batches AS (
    SELECT run_date AS run_order, * EXCLUDE (doc, file_name, date_key, entry_position, approach_no),
           TIMESTAMPTZ '2025-12-09 00:00:00+00' AS ingestion_timestamp
    FROM placed LEFT JOIN entry_classes USING (doc, date_key, entry_position)
    WHERE run_date NOT IN (FROM failed_days)
),
$appended
SELECT * FROM table_rows
