SELECT neo_id, observation_date, epoch_close_approach,
       floor(epoch_close_approach / 86400000)::BIGINT - (observation_date - DATE '1970-01-01') AS day_offset,
       floor(epoch_close_approach / 86400) = observation_date - DATE '1970-01-01' AS looks_like_seconds
FROM observations WHERE day_offset != 0
