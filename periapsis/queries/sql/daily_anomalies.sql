WITH metrics AS (
    UNPIVOT (
        SELECT observation_date, count(*)::DOUBLE AS row_count, avg(relative_velocity_kmh) AS avg_velocity_kmh,
               avg(miss_distance_km) AS avg_miss_distance_km
        FROM observations WHERE observation_date IS NOT NULL GROUP BY observation_date
    ) ON COLUMNS(* EXCLUDE (observation_date)) INTO NAME metric VALUE metric_value
)
SELECT today.observation_date, today.metric, today.metric_value, count(earlier.metric) AS baseline_days,
       if(baseline_days >= 7, avg(earlier.metric_value), NULL) AS baseline_mean,
       if(baseline_days >= 7, stddev_samp(earlier.metric_value), NULL) AS baseline_stddev,
       coalesce(baseline_stddev > 0 AND abs(today.metric_value - baseline_mean) > 3 * baseline_stddev, false)
           AS is_anomaly
FROM metrics AS today LEFT JOIN metrics AS earlier
    ON earlier.metric = today.metric AND today.observation_date - earlier.observation_date BETWEEN 1 AND 28
GROUP BY today.observation_date, today.metric, today.metric_value
