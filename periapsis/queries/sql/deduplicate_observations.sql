SELECT * FROM observations
QUALIFY neo_id IS NULL OR observation_date IS NULL OR epoch_close_approach IS NULL OR row_number() OVER (
    PARTITION BY neo_id, observation_date, epoch_close_approach
    ORDER BY ingestion_timestamp DESC, neo_reference_id NULLS FIRST, name, absolute_magnitude_h NULLS FIRST,
             estimated_diameter_min_meters NULLS FIRST, estimated_diameter_max_meters NULLS FIRST,
             is_potentially_hazardous NULLS FIRST, is_sentry_object NULLS FIRST, relative_velocity_kmh NULLS FIRST,
             miss_distance_km NULLS FIRST, miss_distance_astronomical NULLS FIRST, miss_distance_lunar NULLS FIRST,
             orbiting_body NULLS FIRST, nasa_jpl_url NULLS FIRST
) = 1
