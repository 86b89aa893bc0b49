SELECT observation_date, is_potentially_hazardous, is_sentry_object, orbiting_body, count(*) AS row_count,
       count(DISTINCT neo_id) AS unique_neos, min(ingestion_timestamp) AS first_ingested_at,
       max(ingestion_timestamp) AS last_ingested_at
FROM observations GROUP BY ALL
