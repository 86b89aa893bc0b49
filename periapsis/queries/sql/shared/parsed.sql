-- From `documents` (a unique `doc`, a `payload` and any other columns) to `readable`, `entries`, `nodes` and `flat`.
tree AS MATERIALIZED (
    WITH RECURSIVE descent AS (
        SELECT doc, 'root' AS id, NULL::VARCHAR AS parent, NULL::VARCHAR AS key, try_cast(payload AS JSON) AS value
        FROM documents WHERE json_valid(payload)
        UNION ALL
        SELECT doc, id || '/' || place, id, coalesce(name, (place - 1)::VARCHAR) AS key, child
        FROM (
            SELECT doc, id, generate_subscripts(children, 1) AS place, unnest(names) AS name, unnest(children) AS child
            FROM (
                SELECT doc, id, json_keys(value) AS names,
                       json_extract(value, '$.*') || json_extract(value, '$[*]') AS children
                FROM descent
            )
        )
        QUALIFY place = max(place) OVER (PARTITION BY doc, id, key)
    )
    SELECT doc, id, parent, key, json_type(value) AS type, if(type IN ('OBJECT', 'ARRAY'), NULL, value ->> '$') AS text
    FROM descent
),
listings AS (SELECT * FROM tree WHERE parent = 'root' AND key = 'near_earth_objects'),
lists AS (SELECT tree.* FROM listings JOIN tree ON tree.doc = listings.doc AND tree.parent = listings.id),
readable AS (
    SELECT doc FROM tree WHERE parent IS NULL AND type = 'OBJECT'
    EXCEPT SELECT doc FROM listings WHERE type != 'OBJECT'
    EXCEPT SELECT doc FROM lists WHERE type != 'ARRAY'
),
nodes AS MATERIALIZED (
    WITH RECURSIVE walk AS (
        SELECT lists.doc, lists.key AS date_key, tree.key::INT + 1 AS entry_position, NULL::INT AS approach_no,
               NULL::VARCHAR AS path, tree.id, tree.type, tree.text
        FROM lists JOIN tree ON tree.doc = lists.doc AND tree.parent = lists.id
        WHERE lists.doc IN (FROM readable)
        UNION ALL
        SELECT walk.doc, date_key, entry_position,
               if(path = 'close_approach_data', try_cast(tree.key AS INT) + 1, approach_no),
               if(walk.type = 'ARRAY', path || '[]', concat_ws('.', path, tree.key)), tree.id, tree.type, tree.text
        FROM walk JOIN tree ON tree.doc = walk.doc AND tree.parent = walk.id
    )
    SELECT *, replace(path, 'close_approach_data[].', 'a.') AS field,
           type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number
    FROM walk
),
judged AS (
    SELECT *, CASE
        WHEN field IS NULL OR field IN ('estimated_diameter', 'estimated_diameter.meters', 'close_approach_data[]',
                                        'a.relative_velocity', 'a.miss_distance') THEN type = 'OBJECT'
        WHEN field = 'close_approach_data' THEN type IN ('ARRAY', 'NULL')
        WHEN field = 'name' THEN type = 'VARCHAR'
        WHEN field IN ('id', 'neo_reference_id', 'nasa_jpl_url', 'a.orbiting_body') THEN type IN ('VARCHAR', 'NULL')
        WHEN field IN ('is_potentially_hazardous_asteroid', 'is_sentry_object') THEN type IN ('BOOLEAN', 'NULL')
        WHEN field = 'absolute_magnitude_h' THEN is_number OR type = 'NULL'
        WHEN field = 'a.epoch_date_close_approach' THEN type IN ('BIGINT', 'UBIGINT', 'NULL')
        WHEN field = 'a.close_approach_date' THEN type = 'NULL' OR (type = 'VARCHAR' AND (
            text = '' OR (regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL)))
        WHEN field IN ('estimated_diameter.meters.estimated_diameter_min', 'a.miss_distance.astronomical',
                       'estimated_diameter.meters.estimated_diameter_max', 'a.miss_distance.lunar',
                       'a.relative_velocity.kilometers_per_hour', 'a.miss_distance.kilometers')
            THEN is_number OR (type = 'VARCHAR' AND regexp_full_match(
                if(contains(field, 'kilometers'), replace(text, ',', ''), text),
                ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
        ELSE true
    END AS is_sound
    FROM nodes
),
entries AS MATERIALIZED (
    SELECT doc, date_key, entry_position, bool_and(is_sound) AS is_sound, count(DISTINCT approach_no) AS approaches,
           any_value(type) FILTER (field = 'close_approach_data') AS approaches_type,
           json_group_object(coalesce(field, ''), text) AS e
    FROM judged GROUP BY doc, date_key, entry_position
),
approaches AS (
    SELECT doc, date_key, entry_position, approach_no, json_group_object(field, text) AS a
    FROM nodes WHERE approach_no IS NOT NULL GROUP BY doc, date_key, entry_position, approach_no
),
named AS (
    SELECT *, regexp_replace(coalesce(e ->> '/name', ''), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+\z', '', 'g') AS name
    FROM entries WHERE is_sound
),
placed AS MATERIALIZED (
    SELECT documents.* EXCLUDE (payload), date_key, entry_position, approach_no,
           e ->> '/id' AS neo_id,
           e ->> '/neo_reference_id' AS neo_reference_id,
           name,
           try_cast(a ->> '/a.close_approach_date' AS DATE) AS observation_date,
           (a ->> '/a.epoch_date_close_approach')::BIGINT AS epoch_close_approach,
           if(json_exists(e, '/absolute_magnitude_h'), e ->> '/absolute_magnitude_h', '0')::DOUBLE
               AS absolute_magnitude_h,
           coalesce(e ->> '/estimated_diameter.meters.estimated_diameter_min', '0')::DOUBLE
               AS estimated_diameter_min_meters,
           coalesce(e ->> '/estimated_diameter.meters.estimated_diameter_max', '0')::DOUBLE
               AS estimated_diameter_max_meters,
           json_exists(e, '/is_potentially_hazardous_asteroid')
               AND (e ->> '/is_potentially_hazardous_asteroid')::BOOLEAN AS is_potentially_hazardous,
           json_exists(e, '/is_sentry_object') AND (e ->> '/is_sentry_object')::BOOLEAN AS is_sentry_object,
           replace(coalesce(a ->> '/a.relative_velocity.kilometers_per_hour', '0'), ',', '')::DOUBLE
               AS relative_velocity_kmh,
           replace(coalesce(a ->> '/a.miss_distance.kilometers', '0'), ',', '')::DOUBLE AS miss_distance_km,
           coalesce(a ->> '/a.miss_distance.astronomical', '0')::DOUBLE AS miss_distance_astronomical,
           coalesce(a ->> '/a.miss_distance.lunar', '0')::DOUBLE AS miss_distance_lunar,
           if(json_exists(a, '/a.orbiting_body'), a ->> '/a.orbiting_body', 'Earth') AS orbiting_body,
           if(json_exists(e, '/nasa_jpl_url'), e ->> '/nasa_jpl_url', '') AS nasa_jpl_url
    FROM named JOIN approaches USING (doc, date_key, entry_position) JOIN documents USING (doc)
),
flat AS (SELECT * EXCLUDE (date_key, entry_position) FROM placed),
malformed AS (
    SELECT doc, NULL AS date_key, NULL AS entry_position FROM documents WHERE doc NOT IN (FROM readable)
    UNION ALL
    SELECT doc, date_key, entry_position FROM entries WHERE NOT is_sound
)
