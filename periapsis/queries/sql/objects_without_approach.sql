WITH $parsed_lake
SELECT file_name, date_key, entry_position, run_date, e ->> '/id' AS neo_id, name,
       CASE approaches_type WHEN 'ARRAY' THEN 'empty' WHEN 'NULL' THEN 'null' ELSE 'absent' END AS cause
FROM named JOIN documents USING (doc) WHERE approaches = 0
