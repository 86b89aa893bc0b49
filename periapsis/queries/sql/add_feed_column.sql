WITH $parsed_lake,
$orbit_classes
SELECT * FROM classed
