SELECT *, concat_ws(',',
           if(estimated_diameter_min_meters < 0, 'estimated_diameter_min_meters', NULL),
           if(estimated_diameter_max_meters < 0, 'estimated_diameter_max_meters', NULL),
           if(relative_velocity_kmh < 0, 'relative_velocity_kmh', NULL),
           if(miss_distance_km < 0, 'miss_distance_km', NULL),
           if(miss_distance_astronomical < 0, 'miss_distance_astronomical', NULL),
           if(miss_distance_lunar < 0, 'miss_distance_lunar', NULL)) AS negative_fields
FROM observations WHERE negative_fields != ''
