WITH $parsed_lake,
$feed_batches,
initial AS (FROM observations),
batches AS (FROM sound_batches),
$appended,
days AS (SELECT DISTINCT run_date AS execution_date FROM documents),
loads AS (SELECT DISTINCT run_date AS loaded_on FROM batches),
states AS (
    SELECT execution_date, observation_date,
           row_number() OVER (PARTITION BY execution_date, neo_id, observation_date) AS copy_no,
           $row_checks
    FROM (FROM initial UNION ALL BY NAME FROM batches) LEFT JOIN loads ON loaded_on = observation_date, days
    WHERE coalesce(run_date <= execution_date, true)
      AND NOT coalesce(loaded_on <= execution_date AND coalesce(loaded_on > run_date, true), false)
),
counts AS (
    SELECT execution_date,
           count(*) FILTER (lacks_required) AS required_violations,
           count(*) FILTER (has_negative) AS negative_violations,
           count(*) FILTER (is_swapped) AS diameter_violations,
           count(*) FILTER (copy_no = 2) AS duplicate_violations,
           (count(*) FILTER (observation_date = execution_date) = 0)::BIGINT AS load_violations,
           required_violations + negative_violations + diameter_violations + duplicate_violations
               + load_violations = 0 AS passed,
           count(copy_no) AS table_rows,
           count(*) FILTER (observation_date = execution_date) AS records_loaded
    FROM days LEFT JOIN states USING (execution_date)
    WHERE execution_date NOT IN (FROM failed_days)
    GROUP BY execution_date
)
SELECT execution_date,
       CASE WHEN passed IS NULL THEN 'failed' WHEN execution_date IN (FROM loads) THEN 'loaded' ELSE 'empty' END
           AS status,
       counts.* EXCLUDE (execution_date),
       (SELECT count(*) FROM table_rows WHERE observation_date = days.execution_date) AS final_date_rows
FROM days LEFT JOIN counts USING (execution_date)
