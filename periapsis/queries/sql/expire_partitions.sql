SELECT observation_date, count(*) AS rows_before, count(*) FILTER (NOT expired) AS rows_after, expired
FROM (SELECT observation_date, coalesce(observation_date < DATE '2022-12-01', false) AS expired FROM observations)
GROUP BY ALL
