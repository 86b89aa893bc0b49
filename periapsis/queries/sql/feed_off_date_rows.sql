WITH $parsed_lake,
$feed_batches,
loading AS (SELECT DISTINCT run_date FROM sound_batches)
SELECT run_date, observation_date, count(*) AS row_count, count(DISTINCT neo_id) AS unique_neos,
       (observation_date - run_date)::INT AS day_offset,
       CASE
           WHEN run_date NOT IN (FROM loading) THEN 'not_loaded'
           WHEN observation_date > run_date AND observation_date IN (FROM loading) THEN 'deleted'
           ELSE 'kept'
       END AS fate
FROM flat WHERE observation_date IS DISTINCT FROM run_date GROUP BY run_date, observation_date
