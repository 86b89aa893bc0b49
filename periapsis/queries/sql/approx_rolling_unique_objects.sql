SELECT day AS observation_date,
       count(*) FILTER (observation_date > day - 7) AS rows_7d,
       count(*) AS rows_30d,
       count(DISTINCT neo_id) FILTER (observation_date > day - 7) AS unique_neos_7d,
       count(DISTINCT neo_id) AS unique_neos_30d
FROM (SELECT DISTINCT observation_date AS day FROM observations)
JOIN observations ON observation_date BETWEEN day - 29 AND day
GROUP BY day
