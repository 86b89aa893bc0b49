WITH $parsed_messages
SELECT * EXCLUDE (doc, message_id, published_at, approach_no), message_id, published_at FROM flat
WHERE neo_id IS NOT NULL AND observation_date IS NOT NULL AND epoch_close_approach IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY neo_id, observation_date, epoch_close_approach
    ORDER BY published_at DESC, message_id DESC, approach_no DESC
) = 1
