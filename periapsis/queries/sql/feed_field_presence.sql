WITH $parsed_lake,
sources(column_name, field) AS (
    VALUES ('neo_id', 'id'),
           ('neo_reference_id', 'neo_reference_id'),
           ('name', 'name'),
           ('observation_date', 'a.close_approach_date'),
           ('epoch_close_approach', 'a.epoch_date_close_approach'),
           ('absolute_magnitude_h', 'absolute_magnitude_h'),
           ('estimated_diameter_min_meters', 'estimated_diameter.meters.estimated_diameter_min'),
           ('estimated_diameter_max_meters', 'estimated_diameter.meters.estimated_diameter_max'),
           ('is_potentially_hazardous', 'is_potentially_hazardous_asteroid'),
           ('is_sentry_object', 'is_sentry_object'),
           ('relative_velocity_kmh', 'a.relative_velocity.kilometers_per_hour'),
           ('miss_distance_km', 'a.miss_distance.kilometers'),
           ('miss_distance_astronomical', 'a.miss_distance.astronomical'),
           ('miss_distance_lunar', 'a.miss_distance.lunar'),
           ('orbiting_body', 'a.orbiting_body'),
           ('nasa_jpl_url', 'nasa_jpl_url')
),
found AS (
    SELECT run_date, column_name,
           sum(if(approach_no IS NULL, approaches, 1)) FILTER (type = 'NULL') AS nulls,
           sum(if(approach_no IS NULL, approaches, 1)) FILTER (type != 'NULL') AS given
    FROM nodes JOIN named USING (doc, date_key, entry_position) JOIN sources USING (field) JOIN documents USING (doc)
    GROUP BY ALL
),
totals AS (
    SELECT run_date, row_count, unnest((SELECT list(column_name) FROM sources)) AS column_name
    FROM (SELECT run_date, count(*) AS row_count FROM flat GROUP BY run_date)
)
SELECT run_date, column_name, (row_count - coalesce(nulls, 0) - coalesce(given, 0))::BIGINT AS absent_rows,
       coalesce(nulls, 0)::BIGINT AS null_rows, coalesce(given, 0)::BIGINT AS given_rows
FROM totals LEFT JOIN found USING (run_date, column_name)
