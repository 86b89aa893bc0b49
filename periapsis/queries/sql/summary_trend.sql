SELECT day AS observation_date,
       count(*) FILTER (observation_date = day) AS total_observations,
       count(*) FILTER (observation_date = day AND is_potentially_hazardous) AS hazardous_count,
       min(miss_distance_km) FILTER (observation_date = day) AS closest_approach_km,
       count(observation_date) AS observations_7d,
       count(*) FILTER (is_potentially_hazardous) / nullif(observations_7d, 0) AS hazardous_share_7d,
       min(miss_distance_km) AS closest_7d_km
FROM (SELECT unnest(generate_series(DATE '2025-09-01', DATE '2025-11-30', INTERVAL 1 DAY))::DATE AS day)
LEFT JOIN observations ON observation_date BETWEEN day - 6 AND day
GROUP BY day
