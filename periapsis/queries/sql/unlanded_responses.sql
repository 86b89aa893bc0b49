WITH $winners
SELECT response_id, file_name, run_date, fetched_at,
       CASE
           WHEN http_status IS NULL THEN 'no status'
           WHEN http_status != 200 THEN 'status ' || http_status
           WHEN payload IS NULL THEN 'no payload'
           WHEN NOT json_valid(payload) THEN 'not valid JSON, or beyond the limits of the parser'
           ELSE 'superseded'
       END AS reason
FROM feed_responses ANTI JOIN winners USING (response_id)
