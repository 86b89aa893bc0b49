-- Each distinct message as a document with one entry.
documents AS (
    SELECT DISTINCT message_id AS doc, message_id, published_at,
           if(json_valid(payload), '{"near_earth_objects": {"": [' || payload || ']}}', NULL) AS payload
    FROM object_messages
),
$parsed
