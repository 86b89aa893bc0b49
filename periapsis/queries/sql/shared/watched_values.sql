watched AS (
    UNPIVOT (
        SELECT neo_id, observation_date, epoch_close_approach, orbiting_body, relative_velocity_kmh, miss_distance_km
        FROM observations
    ) ON relative_velocity_kmh, miss_distance_km INTO NAME measurement VALUE measured_value
)
