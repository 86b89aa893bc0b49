usable AS (SELECT * FROM feed_responses WHERE http_status = 200 AND json_valid(payload)),
winners AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, response_id DESC) = 1
)
