WITH cells AS (
    SELECT column_name, text, column_type, if(column_type = 'DOUBLE', try_cast(text AS DOUBLE), NULL) AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM observations) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE observations) USING (column_name)
),
defaults AS (
    SELECT *, CASE
        WHEN column_name IN ('name', 'nasa_jpl_url') THEN text IS NOT DISTINCT FROM ''
        WHEN column_name = 'orbiting_body' THEN text IS NOT DISTINCT FROM 'Earth'
        WHEN column_type = 'BOOLEAN' THEN text IS NOT DISTINCT FROM 'false'
        WHEN column_type = 'DOUBLE' THEN number IS NOT DISTINCT FROM 0
    END AS is_default
    FROM cells
)
SELECT column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(DISTINCT if(number = 0, '0', text)) AS distinct_count, sum(is_default::INT)::BIGINT AS default_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
       stddev_samp(number) AS stddev_value
FROM defaults GROUP BY column_name
