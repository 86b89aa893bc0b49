SELECT run_date, if(run_date < DATE '2025-11-09', 'archive', 'standard') AS tier, count(*) AS documents,
       sum(strlen(payload))::BIGINT AS payload_bytes
FROM raw_feeds GROUP BY run_date
