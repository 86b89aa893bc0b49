WITH $parsed_lake
SELECT * EXCLUDE (doc, approach_no) FROM flat
