WITH $winners,
documents AS (
    SELECT 'old ' || file_name AS doc, file_name, false AS is_new, payload
    FROM raw_feeds SEMI JOIN winners USING (file_name)
    UNION ALL
    SELECT 'new ' || file_name, file_name, true, payload
    FROM winners SEMI JOIN raw_feeds USING (file_name)
),
$parsed,
sides AS (
    SELECT file_name, neo_id, observation_date, epoch_close_approach, is_new, miss_distance_km,
           struct_pack(*COLUMNS(* EXCLUDE (doc, is_new, approach_no))) AS content
    FROM flat
)
SELECT file_name, neo_id, observation_date, epoch_close_approach,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'revised' ELSE 'removed' END AS change,
       count(*) FILTER (NOT is_new) AS old_rows,
       count(*) FILTER (is_new) AS new_rows,
       min(miss_distance_km) FILTER (NOT is_new) AS old_miss_distance_km,
       min(miss_distance_km) FILTER (is_new) AS new_miss_distance_km
FROM sides GROUP BY file_name, neo_id, observation_date, epoch_close_approach
HAVING count(DISTINCT (is_new, content)) < 2 * count(DISTINCT content)
