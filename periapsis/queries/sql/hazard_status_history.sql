WITH days AS (
    SELECT neo_id, observation_date, bool_or(is_potentially_hazardous) AS hazardous FROM observations
    WHERE neo_id IS NOT NULL AND observation_date IS NOT NULL AND is_potentially_hazardous IS NOT NULL GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY neo_id ORDER BY observation_date)
              - row_number() OVER (PARTITION BY neo_id, hazardous ORDER BY observation_date) AS island
    FROM days
)
SELECT neo_id, (row_number() OVER periods)::INT AS period_no, hazardous, min(observation_date) AS valid_from,
       max(observation_date) AS last_seen, lead(min(observation_date)) OVER periods AS valid_to,
       count(*) AS days_observed
FROM islands GROUP BY neo_id, hazardous, island
WINDOW periods AS (PARTITION BY neo_id ORDER BY min(observation_date))
