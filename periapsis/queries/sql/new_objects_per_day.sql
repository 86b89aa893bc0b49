WITH sightings AS (
    SELECT *, observation_date = min(observation_date) OVER (PARTITION BY neo_id) AS is_new
    FROM observations WHERE neo_id IS NOT NULL AND observation_date IS NOT NULL
),
days AS (
    SELECT observation_date, count(DISTINCT neo_id) AS unique_neos,
           count(DISTINCT neo_id) FILTER (is_new) AS new_neos,
           count(DISTINCT neo_id) FILTER (NOT is_new) AS returning_neos,
           count(DISTINCT neo_id) FILTER (is_new AND is_potentially_hazardous) AS new_hazardous_neos
    FROM sightings GROUP BY observation_date
)
SELECT *, (sum(new_neos) OVER (ORDER BY observation_date))::BIGINT AS known_neos FROM days
