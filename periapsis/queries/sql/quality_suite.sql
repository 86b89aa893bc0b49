WITH checked AS (
    SELECT observation_date, row_number() OVER (PARTITION BY neo_id, observation_date) AS copy_no,
           $row_checks
    FROM observations
),
counts AS (
    SELECT count(*) FILTER (lacks_required) AS required_fields,
           count(*) FILTER (has_negative) AS non_negative,
           count(*) FILTER (is_swapped) AS diameter_order,
           count(*) FILTER (copy_no = 2) AS duplicates,
           (count(*) FILTER (observation_date = DATE '2025-10-28') = 0)::BIGINT AS load_present
    FROM checked
)
SELECT *, violations = 0 AS passed FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violations)
