SELECT observation_date,
       (row_number() OVER (PARTITION BY observation_date ORDER BY min(miss_distance_km), neo_id))::INT AS position,
       neo_id, min(miss_distance_km) AS miss_distance_km,
       coalesce(bool_or(is_potentially_hazardous), false) AS hazardous
FROM observations WHERE neo_id IS NOT NULL AND observation_date IS NOT NULL AND miss_distance_km > 0
GROUP BY observation_date, neo_id QUALIFY position <= 5
