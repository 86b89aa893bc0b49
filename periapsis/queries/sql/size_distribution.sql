WITH counts AS (
    SELECT date_trunc('month', observation_date)::DATE AS month_start,
           CASE
               WHEN coalesce(estimated_diameter_max_meters, 0) <= 0 THEN 'unknown'
               WHEN estimated_diameter_max_meters < 25 THEN 'small'
               WHEN estimated_diameter_max_meters < 140 THEN 'medium'
               WHEN estimated_diameter_max_meters < 1000 THEN 'large'
               ELSE 'very_large'
           END AS size_class,
           count(*) AS row_count, count(DISTINCT neo_id) AS unique_neos,
           count(*) FILTER (is_potentially_hazardous) AS hazardous_count
    FROM observations WHERE observation_date IS NOT NULL GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY month_start) AS month_share FROM counts
