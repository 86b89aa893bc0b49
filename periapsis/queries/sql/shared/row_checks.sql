observation_date IS NULL OR neo_id IS NULL OR absolute_magnitude_h IS NULL AS lacks_required,
coalesce(least(estimated_diameter_min_meters, estimated_diameter_max_meters, relative_velocity_kmh, miss_distance_km,
               miss_distance_astronomical, miss_distance_lunar) < 0, false) AS has_negative,
coalesce(estimated_diameter_min_meters > estimated_diameter_max_meters, false) AS is_swapped
