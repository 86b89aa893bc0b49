SELECT observation_date, count(*) AS row_count, count(*) FILTER (lag < 0) AS early_rows,
       count(*) FILTER (lag IN (0, 1)) AS on_time_rows, count(*) FILTER (lag > 1) AS late_rows,
       max(lag)::INT AS max_lag_days, count(DISTINCT lag) AS load_days, max(ingestion_timestamp) AS last_ingested_at
FROM (SELECT *, make_timestamp(epoch_us(ingestion_timestamp))::DATE - observation_date AS lag FROM observations)
WHERE observation_date IS NOT NULL GROUP BY observation_date
