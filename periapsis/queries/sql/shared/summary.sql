summary AS (
    SELECT observation_date,
           count(*) AS total_observations,
           count(DISTINCT neo_id) AS unique_neos,
           count(*) FILTER (is_potentially_hazardous) AS hazardous_count,
           count(*) FILTER (NOT is_potentially_hazardous) AS non_hazardous_count,
           count(*) FILTER (is_sentry_object) AS sentry_count,
           count(*) FILTER (NOT is_sentry_object) AS non_sentry_count,
           min(miss_distance_km) AS closest_approach_km,
           max(miss_distance_km) AS farthest_approach_km,
           avg(miss_distance_km) AS avg_miss_distance_km,
           sum(miss_distance_km) AS total_miss_distance_km,
           min(miss_distance_lunar) AS closest_approach_lunar,
           max(miss_distance_lunar) AS farthest_approach_lunar,
           avg(miss_distance_lunar) AS avg_miss_distance_lunar,
           min(estimated_diameter_min_meters) AS smallest_neo_min_m,
           max(estimated_diameter_max_meters) AS largest_neo_max_m,
           avg(estimated_diameter_max_meters) AS avg_diameter_m,
           avg(estimated_diameter_min_meters) AS avg_diameter_min_m,
           min(relative_velocity_kmh) AS slowest_velocity_kmh,
           max(relative_velocity_kmh) AS fastest_velocity_kmh,
           avg(relative_velocity_kmh) AS avg_velocity_kmh,
           count(*) FILTER (orbiting_body = 'Earth') AS orbiting_earth_count,
           count(*) FILTER (orbiting_body = 'Mars') AS orbiting_mars_count
    FROM table_rows GROUP BY observation_date
)
