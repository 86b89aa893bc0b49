SELECT is_potentially_hazardous, is_sentry_object, orbiting_body,
       grouping(is_potentially_hazardous) = 1 AS all_hazard,
       grouping(is_sentry_object) = 1 AS all_sentry,
       grouping(orbiting_body) = 1 AS all_bodies,
       count(*) AS row_count, count(DISTINCT neo_id) AS unique_neos, min(miss_distance_km) AS closest_approach_km,
       avg(estimated_diameter_max_meters) AS avg_diameter_m, avg(relative_velocity_kmh) AS avg_velocity_kmh
FROM observations GROUP BY CUBE (is_potentially_hazardous, is_sentry_object, orbiting_body) HAVING count(*) > 0
