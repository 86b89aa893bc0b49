WITH counts AS (
    SELECT date_trunc('month', observation_date)::DATE AS month_start,
           if(trim(orbiting_body, ' ') != '', lower(trim(orbiting_body, ' ')), 'unknown') AS body,
           count(*) AS row_count, count(*) FILTER (is_potentially_hazardous) AS hazardous_count,
           count(DISTINCT orbiting_body) AS spellings
    FROM observations WHERE observation_date IS NOT NULL GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY month_start) AS month_share FROM counts
