SELECT neo_id, name, absolute_magnitude_h, estimated_diameter_max_meters, is_potentially_hazardous,
       min(observation_date) OVER object AS first_date,
       max(observation_date) OVER object AS last_date,
       count(DISTINCT (observation_date, epoch_close_approach)) OVER object AS approaches,
       min(miss_distance_km) FILTER (miss_distance_km > 0) OVER object AS closest_approach_km
FROM observations WHERE neo_id IS NOT NULL
WINDOW object AS (PARTITION BY neo_id)
QUALIFY row_number() OVER (
    PARTITION BY neo_id
    ORDER BY observation_date DESC NULLS LAST, ingestion_timestamp DESC, name, absolute_magnitude_h NULLS FIRST,
             estimated_diameter_max_meters NULLS FIRST, is_potentially_hazardous NULLS FIRST
) = 1
