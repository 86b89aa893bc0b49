WITH $replayed,
marks AS (
    SELECT observation_date, 'before' AS mark FROM observations
    UNION SELECT observation_date, 'after' FROM table_rows
    UNION SELECT unnest([observation_date, run_date]), 'touched' FROM batches
)
SELECT observation_date,
       CASE
           WHEN NOT bool_or(mark = 'before') THEN 'new'
           WHEN NOT bool_or(mark = 'after') THEN 'emptied'
           ELSE 'changed'
       END AS cause
FROM marks GROUP BY observation_date HAVING bool_or(mark = 'touched') AND count(*) > 1
