WITH $parsed_lake
SELECT path, CASE WHEN is_number THEN 'number' WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT doc) AS documents, min(run_date) AS first_run_date,
       max(run_date) AS last_run_date
FROM nodes JOIN documents USING (doc) WHERE path IS NOT NULL GROUP BY ALL
