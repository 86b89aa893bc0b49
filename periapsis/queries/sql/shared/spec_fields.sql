listed AS (
    SELECT spec_name, item.key::INT + 1 AS position,
           if(json_type(item.value, '/name') = 'VARCHAR', item.value ->> '/name', NULL) AS column_name,
           MAP {'STRING': 'string', 'INTEGER': 'bigint', 'FLOAT': 'double', 'BOOLEAN': 'boolean', 'DATE': 'date',
                'TIMESTAMP': 'timestamp'}[item.value ->> '/type'] AS column_type,
           MAP {'REQUIRED': true, 'NULLABLE': false}[item.value ->> '/mode'] AS required,
           if(json_type(item.value, '/description') = 'VARCHAR', item.value ->> '/description', '') AS description
    FROM (SELECT * FROM schema_specs WHERE try(json_type(spec)) = 'ARRAY'), json_each(spec) AS item
),
usable AS (
    SELECT spec_name FROM listed GROUP BY spec_name
    HAVING count(*) = least(count(DISTINCT column_name), count(column_type), count(required))
       AND bool_or(column_name = 'observation_date' AND column_type = 'date')
       AND count(*) FILTER (column_name IN ('is_potentially_hazardous', 'is_sentry_object', 'orbiting_body')) = 3
),
spec_fields AS (SELECT * FROM listed SEMI JOIN usable USING (spec_name))
