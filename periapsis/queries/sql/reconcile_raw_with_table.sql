WITH $parsed_lake,
landed AS (
    SELECT observation_date, neo_id, epoch_close_approach, count(*) AS n, min(miss_distance_km) AS km
    FROM flat GROUP BY ALL
),
held AS (
    SELECT observation_date, neo_id, epoch_close_approach, count(*) AS n, min(miss_distance_km) AS km
    FROM observations GROUP BY ALL
),
matched AS (
    SELECT coalesce(landed.observation_date, held.observation_date) AS observation_date,
           landed.n AS raw_n, held.n AS table_n, held.km IS NULL OR abs(landed.km - held.km) > 1 AS differs
    FROM landed FULL JOIN held
        ON landed.observation_date = held.observation_date AND landed.neo_id IS NOT DISTINCT FROM held.neo_id
        AND landed.epoch_close_approach IS NOT DISTINCT FROM held.epoch_close_approach
)
SELECT observation_date,
       coalesce(sum(raw_n), 0)::BIGINT AS raw_rows,
       coalesce(sum(table_n), 0)::BIGINT AS table_rows,
       count(raw_n) FILTER (table_n IS NULL) AS only_in_raw,
       count(table_n) FILTER (raw_n IS NULL) AS only_in_table,
       count(raw_n + table_n) AS in_both,
       count(raw_n + table_n) FILTER (differs) AS distance_differs
FROM (SELECT DISTINCT run_date AS observation_date FROM raw_feeds) LEFT JOIN matched USING (observation_date)
GROUP BY observation_date
