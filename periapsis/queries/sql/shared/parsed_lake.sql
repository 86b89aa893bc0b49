documents AS (SELECT file_name AS doc, file_name, run_date, payload FROM raw_feeds),
$parsed
