WITH $spec_fields
SELECT *, column_name = 'observation_date' AS is_partition,
       list_position(['is_potentially_hazardous', 'is_sentry_object', 'orbiting_body'], column_name) AS cluster_position
FROM spec_fields
