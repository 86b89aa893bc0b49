SELECT orbiting_body, is_potentially_hazardous, count(*) AS row_count, min(speed) AS slowest_kmh,
       quantile_cont(speed, 0.05) AS p05_kmh, quantile_cont(speed, 0.5) AS median_kmh,
       quantile_cont(speed, 0.95) AS p95_kmh, max(speed) AS fastest_kmh, avg(speed) AS mean_kmh
FROM (SELECT *, relative_velocity_kmh AS speed FROM observations) WHERE speed > 0 GROUP BY ALL
