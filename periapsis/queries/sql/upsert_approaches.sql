WITH changes AS (
    SELECT * EXCLUDE (record_id, run_id) FROM staged_records
    WHERE neo_id IS NOT NULL AND observation_date IS NOT NULL AND epoch_close_approach IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY neo_id, observation_date, epoch_close_approach ORDER BY ingestion_timestamp DESC, record_id DESC
    ) = 1
)
SELECT * FROM observations ANTI JOIN changes USING (neo_id, observation_date, epoch_close_approach)
UNION ALL
SELECT * FROM changes
