WITH $spec_fields,
null_counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM observations) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
),
table_fields AS (
    SELECT unnest((SELECT list(spec_name) FROM usable)) AS spec_name, column_name, null_rows,
           replace(split_part(lower(column_type), ' ', 1), 'varchar', 'string') AS table_type
    FROM (DESCRIBE observations) JOIN null_counts USING (column_name)
)
SELECT spec_name, column_name, null_rows,
       CASE
           WHEN table_type IS NULL THEN 'not_in_table'
           WHEN column_type IS NULL THEN 'not_in_spec'
           WHEN column_type != table_type THEN 'type_differs'
           WHEN required AND null_rows > 0 THEN 'has_nulls'
           ELSE 'ok'
       END AS status
FROM spec_fields FULL JOIN table_fields USING (spec_name, column_name)
