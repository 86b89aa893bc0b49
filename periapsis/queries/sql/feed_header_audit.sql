WITH $parsed_lake,
headers AS (
    SELECT doc, type, text FROM tree WHERE parent = 'root' AND key = 'element_count'
),
audits AS (
    SELECT doc,
           CASE WHEN type IS NULL THEN 0 WHEN type IN ('BIGINT', 'UBIGINT') THEN text::BIGINT END AS element_count,
           (SELECT count(*) FROM lists WHERE lists.doc = readable.doc) AS date_keys,
           count(entry_position) AS entries,
           count(entry_position) IS NOT DISTINCT FROM element_count AS count_matches,
           count(*) FILTER (NOT is_sound) AS malformed_entries,
           count(*) FILTER (is_sound AND approaches = 0) AS skipped_entries,
           sum(if(is_sound, approaches, 0))::BIGINT AS approach_rows
    FROM readable LEFT JOIN headers USING (doc) LEFT JOIN entries USING (doc) GROUP BY doc, type, text
)
SELECT file_name, run_date, audits.doc IS NOT NULL AS readable, audits.* EXCLUDE (doc)
FROM documents LEFT JOIN audits USING (doc)
