WITH $staged_batches,
checked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, neo_id, observation_date) AS copy_no,
           $row_checks
    FROM staged
),
verdicts AS (
    SELECT run_id, run_date, count(*) AS batch_rows,
           count(*) FILTER (lacks_required) AS required_violations,
           count(*) FILTER (has_negative) AS negative_violations,
           count(*) FILTER (is_swapped) AS diameter_violations,
           count(*) FILTER (copy_no = 2) AS duplicate_violations,
           (count(*) FILTER (observation_date = run_date) = 0)::BIGINT AS load_violations,
           greatest(required_violations, negative_violations, diameter_violations, duplicate_violations,
                    load_violations) = 0 AS published
    FROM checked GROUP BY run_id, run_date
),
initial AS (FROM observations),
batches AS (SELECT * EXCLUDE (run_id) FROM staged WHERE run_id IN (SELECT run_id FROM verdicts WHERE published)),
$appended
SELECT *, (SELECT count(*) FROM table_rows WHERE observation_date = verdicts.run_date) AS final_date_rows FROM verdicts
