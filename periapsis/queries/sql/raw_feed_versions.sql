WITH $winners,
line AS (
    SELECT *,
           row_number() OVER (PARTITION BY file_name ORDER BY response_id IS NOT NULL, valid_from, response_id) AS place
    FROM (
        SELECT file_name, NULL AS response_id, landed_at AS valid_from, payload FROM raw_feeds
        UNION ALL
        SELECT file_name, response_id, fetched_at, payload FROM usable
    )
),
changes AS (
    SELECT * FROM line QUALIFY payload IS DISTINCT FROM lag(payload) OVER (PARTITION BY file_name ORDER BY place)
)
SELECT file_name, (row_number() OVER history)::INT AS version, response_id, valid_from,
       lead(valid_from) OVER history AS valid_to, lead(place) OVER history IS NULL AS is_current,
       strlen(payload) AS payload_bytes
FROM changes WINDOW history AS (PARTITION BY file_name ORDER BY place)
