WITH $parsed_messages,
checked AS (
    SELECT doc,
           $row_checks
    FROM flat
),
windows AS (
    SELECT message_id AS doc, to_timestamp(floor(epoch(published_at) / 1800) * 1800) AS window_start,
           sum(count(*)) OVER (PARTITION BY window_start) AS deliveries
    FROM object_messages GROUP BY doc, window_start
)
SELECT window_start, deliveries::BIGINT AS deliveries, count(DISTINCT doc) AS messages,
       count(malformed.doc) AS malformed_messages,
       count(checked.doc) AS approach_rows,
       count(*) FILTER (lacks_required) AS required_rows,
       count(*) FILTER (has_negative) AS negative_rows,
       count(*) FILTER (is_swapped) AS diameter_rows
FROM windows LEFT JOIN malformed USING (doc) LEFT JOIN checked USING (doc) GROUP BY window_start, deliveries
