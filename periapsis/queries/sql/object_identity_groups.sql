WITH RECURSIVE links AS (
    SELECT neo_id AS one, neo_reference_id AS other FROM observations
    UNION
    SELECT neo_reference_id, neo_id FROM observations
),
reached(object_id, origin) AS (
    SELECT one, one FROM links WHERE one IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = object_id WHERE other > origin
),
members AS (SELECT object_id, min(origin) AS group_id FROM reached GROUP BY object_id),
own AS (SELECT neo_id AS object_id, count(*) AS own_rows FROM observations GROUP BY neo_id)
SELECT object_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(coalesce(own_rows, 0)) OVER (PARTITION BY group_id))::BIGINT AS group_rows
FROM members LEFT JOIN own USING (object_id)
