WITH checked AS (
    SELECT observation_date, count(*) OVER (PARTITION BY neo_id, observation_date) > 1 AS is_duplicate,
           $row_checks
    FROM observations
)
SELECT observation_date, count(*) AS row_count,
       count(*) FILTER (lacks_required) AS required_rows,
       count(*) FILTER (has_negative) AS negative_rows,
       count(*) FILTER (is_swapped) AS diameter_rows,
       count(*) FILTER (is_duplicate) AS duplicate_rows,
       count(*) FILTER (NOT (lacks_required OR has_negative OR is_swapped OR is_duplicate)) AS clean_rows,
       clean_rows / row_count AS clean_share,
       clean_rows = row_count AS passed
FROM checked GROUP BY observation_date
