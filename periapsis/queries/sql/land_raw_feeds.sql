WITH $winners
SELECT file_name, if(file_name IN (SELECT file_name FROM raw_feeds), 'replaced', 'added') AS action, run_date,
       fetched_at AS landed_at, response_id, strlen(payload) AS payload_bytes
FROM winners
UNION ALL
SELECT file_name, 'kept', run_date, landed_at, NULL, strlen(payload) FROM raw_feeds ANTI JOIN winners USING (file_name)
