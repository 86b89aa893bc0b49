WITH RECURSIVE $watched_values,
remaining AS (
    SELECT orbiting_body, measurement, measured_value, 0 AS clips FROM watched WHERE measured_value > 0
    UNION ALL
    SELECT orbiting_body, measurement, measured_value, clips + 1 FROM remaining WHERE clips < 10
    WINDOW series AS (PARTITION BY orbiting_body, measurement)
    QUALIFY min(measured_value) OVER series = max(measured_value) OVER series
         OR abs(measured_value - avg(measured_value) OVER series) <= 3 * stddev_pop(measured_value) OVER series
),
passes AS (
    SELECT orbiting_body, measurement, clips, count(*) AS kept, avg(measured_value) AS mean,
           stddev_pop(measured_value) AS deviation
    FROM remaining GROUP BY ALL
)
SELECT orbiting_body, measurement, max(kept) AS value_count, min(kept) AS kept_count,
       count(DISTINCT kept)::INT - 1 AS rounds, arg_max(mean, clips) AS clipped_mean,
       arg_max(deviation, clips) AS clipped_stddev
FROM passes GROUP BY ALL
