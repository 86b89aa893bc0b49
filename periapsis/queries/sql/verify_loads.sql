SELECT run_date AS execution_date, count(observation_date) AS record_count, count(DISTINCT neo_id) AS unique_neos,
       min(miss_distance_km) AS closest_approach_km,
       if(record_count > 0, count(*) FILTER (is_potentially_hazardous), NULL) AS hazardous_count,
       printf('%.2f km', closest_approach_km) AS closest_approach_text
FROM (SELECT DISTINCT run_date FROM load_runs) LEFT JOIN observations ON observation_date = run_date
GROUP BY run_date
