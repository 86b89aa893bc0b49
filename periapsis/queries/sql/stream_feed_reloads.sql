WITH $winners,
documents AS (SELECT file_name AS doc, file_name, run_date, response_id, payload FROM winners),
$parsed
SELECT * EXCLUDE (doc, approach_no) FROM flat
