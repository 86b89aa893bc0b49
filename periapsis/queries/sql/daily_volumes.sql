SELECT observation_date, count(*) AS record_count, count(DISTINCT neo_id) AS unique_neos,
       count(*) FILTER (is_potentially_hazardous) AS hazardous_count
FROM observations WHERE observation_date >= DATE '2025-11-23' GROUP BY ALL ORDER BY observation_date DESC
