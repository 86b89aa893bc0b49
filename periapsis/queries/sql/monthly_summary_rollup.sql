SELECT date_trunc('month', observation_date)::DATE AS month_start,
       count(DISTINCT observation_date) AS days_with_data,
       count(*) AS total_observations,
       count(DISTINCT neo_id) AS unique_neos,
       count(*) FILTER (is_potentially_hazardous) AS hazardous_count,
       count(*) FILTER (is_sentry_object) AS sentry_count,
       min(miss_distance_km) AS closest_approach_km,
       max(estimated_diameter_max_meters) AS largest_neo_max_m,
       avg(miss_distance_km) AS avg_miss_distance_km,
       avg(estimated_diameter_max_meters) AS avg_diameter_m,
       avg(relative_velocity_kmh) AS avg_velocity_kmh,
       first(observation_date ORDER BY day_rows DESC, observation_date) AS busiest_date
FROM (SELECT *, count(*) OVER (PARTITION BY observation_date) AS day_rows FROM observations)
WHERE observation_date IS NOT NULL GROUP BY month_start
