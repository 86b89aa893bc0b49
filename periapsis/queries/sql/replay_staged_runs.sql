WITH $replayed
SELECT * FROM table_rows
