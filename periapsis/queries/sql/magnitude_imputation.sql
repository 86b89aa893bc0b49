WITH sized AS (
    SELECT *, log10(if(estimated_diameter_min_meters > 0
                       AND estimated_diameter_min_meters <= estimated_diameter_max_meters,
                       estimated_diameter_max_meters, NULL)) AS log_size,
           nullif(absolute_magnitude_h, 0) AS magnitude
    FROM observations
)
SELECT neo_id, observation_date, epoch_close_approach, absolute_magnitude_h, estimated_diameter_max_meters,
       regr_intercept(magnitude, log_size) OVER () + regr_slope(magnitude, log_size) OVER () * log_size
           AS estimated_magnitude
FROM sized QUALIFY magnitude IS NULL
