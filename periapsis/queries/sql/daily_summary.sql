WITH table_rows AS (FROM observations),
$summary
SELECT * FROM summary
