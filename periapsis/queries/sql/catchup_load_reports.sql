WITH $parsed_lake,
$feed_batches,
figures AS (
    SELECT run_date,
           count(*) AS batch_rows,
           count(*) FILTER (observation_date = run_date) AS records_loaded,
           count(DISTINCT neo_id) FILTER (observation_date = run_date) AS unique_neos,
           (sum(if(is_potentially_hazardous, 1, 0)) FILTER (observation_date = run_date))::BIGINT AS hazardous_count,
           min(miss_distance_km) FILTER (observation_date = run_date) AS closest_approach_km
    FROM sound_batches GROUP BY run_date
),
days AS (SELECT unnest(generate_series(DATE '2025-10-28', DATE '2025-12-07', INTERVAL 1 DAY))::DATE AS run_date)
SELECT run_date AS execution_date,
       CASE
           WHEN run_date NOT IN (SELECT run_date FROM documents) THEN 'missing'
           WHEN run_date IN (FROM failed_days) THEN 'failed'
           WHEN batch_rows IS NULL THEN 'empty'
           ELSE 'loaded'
       END AS status,
       figures.* EXCLUDE (run_date)
FROM days LEFT JOIN figures USING (run_date)
