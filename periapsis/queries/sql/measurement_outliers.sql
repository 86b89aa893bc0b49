WITH $watched_values,
quartiles AS (
    SELECT *, quantile_cont(measured_value, [0.25, 0.75]) OVER (PARTITION BY orbiting_body, measurement) AS q
    FROM watched
)
SELECT * EXCLUDE (q), q[1] - 3 * (q[2] - q[1]) AS lower_fence, q[2] + 3 * (q[2] - q[1]) AS upper_fence
FROM quartiles WHERE measured_value NOT BETWEEN lower_fence AND upper_fence
