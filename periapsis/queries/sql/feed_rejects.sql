WITH $parsed_lake
SELECT file_name, date_key, entry_position, run_date, if(entry_position IS NULL, 'document', 'entry') AS level
FROM malformed JOIN documents USING (doc)
