-- `classed`: the table's rows with the latest `orbit_class` of their object, from `entry_classes`.
entry_classes AS (
    SELECT doc, date_key, entry_position, text AS orbit_class FROM nodes WHERE path = 'orbit_class' AND type = 'VARCHAR'
),
classes AS (
    SELECT e ->> '/id' AS neo_id, orbit_class
    FROM entry_classes JOIN named USING (doc, date_key, entry_position) JOIN documents USING (doc)
    QUALIFY row_number() OVER (PARTITION BY neo_id ORDER BY run_date DESC, orbit_class) = 1
),
classed AS (SELECT observations.*, orbit_class FROM observations LEFT JOIN classes USING (neo_id))
