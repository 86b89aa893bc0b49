SELECT neo_id, observation_date, epoch_close_approach,
       miss_distance_km, miss_distance_astronomical, miss_distance_lunar,
       coalesce(miss_distance_astronomical != 0
                AND abs(miss_distance_astronomical * 149597870.7 - miss_distance_km) > 0.01 * abs(miss_distance_km),
                false) AS astronomical_mismatch,
       coalesce(miss_distance_lunar != 0
                AND abs(miss_distance_lunar * 384400 - miss_distance_km) > 0.01 * abs(miss_distance_km),
                false) AS lunar_mismatch
FROM observations WHERE miss_distance_km != 0 AND (astronomical_mismatch OR lunar_mismatch)
