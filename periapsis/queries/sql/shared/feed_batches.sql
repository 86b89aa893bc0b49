-- The batches of the days in `flat`: `day_batches` has all, `sound_batches` only days without malformed input.
day_batches AS (
    SELECT run_date AS run_order, * EXCLUDE (doc, file_name, approach_no),
           TIMESTAMPTZ '2025-12-09 00:00:00+00' AS ingestion_timestamp
    FROM flat
),
failed_days AS (SELECT DISTINCT run_date FROM documents JOIN malformed USING (doc)),
sound_batches AS (SELECT * FROM day_batches WHERE run_date NOT IN (FROM failed_days))
