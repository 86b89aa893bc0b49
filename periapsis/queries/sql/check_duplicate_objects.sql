SELECT neo_id, observation_date, count(*) AS row_count, count(DISTINCT [epoch_close_approach]) AS distinct_epochs,
       min(ingestion_timestamp) AS first_ingested_at, max(ingestion_timestamp) AS last_ingested_at
FROM observations GROUP BY ALL HAVING count(*) > 1
