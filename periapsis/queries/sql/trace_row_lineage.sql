WITH $parsed_lake,
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM observations),
sources AS (
    SELECT row_no, s.file_name, date_key, entry_position, landed_at,
           bool_or(
               (t.neo_reference_id, t.name, t.absolute_magnitude_h, t.estimated_diameter_min_meters,
                t.estimated_diameter_max_meters, t.is_potentially_hazardous, t.is_sentry_object,
                t.relative_velocity_kmh, t.miss_distance_km, t.miss_distance_astronomical, t.miss_distance_lunar,
                t.orbiting_body, t.nasa_jpl_url)
               IS NOT DISTINCT FROM
               (s.neo_reference_id, s.name, s.absolute_magnitude_h, s.estimated_diameter_min_meters,
                s.estimated_diameter_max_meters, s.is_potentially_hazardous, s.is_sentry_object,
                s.relative_velocity_kmh, s.miss_distance_km, s.miss_distance_astronomical, s.miss_distance_lunar,
                s.orbiting_body, s.nasa_jpl_url)
           ) AS is_identical
    FROM numbered AS t
    JOIN placed AS s ON t.neo_id IS NOT DISTINCT FROM s.neo_id
        AND t.observation_date IS NOT DISTINCT FROM s.observation_date
        AND t.epoch_close_approach IS NOT DISTINCT FROM s.epoch_close_approach
    JOIN raw_feeds ON raw_feeds.file_name = s.file_name
    GROUP BY ALL
),
best AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS entry_count FROM sources
    QUALIFY row_number() OVER (
        PARTITION BY row_no ORDER BY is_identical DESC, landed_at DESC, file_name, date_key, entry_position) = 1
)
SELECT neo_id, observation_date, epoch_close_approach, miss_distance_km, ingestion_timestamp,
       CASE is_identical WHEN true THEN 'identical' WHEN false THEN 'differs' ELSE 'untraced' END AS lineage,
       coalesce(entry_count, 0) AS source_entries, file_name, date_key, entry_position
FROM numbered LEFT JOIN best USING (row_no)
