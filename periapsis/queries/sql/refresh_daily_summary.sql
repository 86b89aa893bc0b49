WITH $replayed,
$summary
SELECT * FROM summary
