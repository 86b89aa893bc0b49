SELECT neo_id,
       min(observation_date) FILTER (is_sentry_object) AS first_listed_date,
       max(observation_date) FILTER (is_sentry_object) AS last_listed_date,
       count(DISTINCT observation_date) FILTER (is_sentry_object) AS listed_days,
       max(observation_date) FILTER (is_sentry_object IS NOT NULL) = last_listed_date AS still_listed,
       min(miss_distance_km) FILTER (miss_distance_km > 0) AS closest_approach_km,
       max(estimated_diameter_max_meters) FILTER (estimated_diameter_max_meters > 0) AS largest_diameter_m,
       coalesce(bool_or(is_potentially_hazardous), false) AS ever_hazardous
FROM observations WHERE neo_id IS NOT NULL AND observation_date IS NOT NULL
GROUP BY neo_id HAVING bool_or(is_sentry_object)
