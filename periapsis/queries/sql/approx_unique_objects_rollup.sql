WITH periods AS (
    SELECT *, unnest(['week', 'month', 'all']) AS grain,
           unnest([date_trunc('week', observation_date), date_trunc('month', observation_date), NULL])::DATE
               AS period_start
    FROM observations WHERE observation_date IS NOT NULL
)
SELECT grain, period_start, count(*) AS row_count, count(DISTINCT neo_id) AS unique_neos,
       count(DISTINCT neo_id) FILTER (is_potentially_hazardous) AS hazardous_neos
FROM periods GROUP BY ALL
