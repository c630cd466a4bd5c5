-- Non-key text columns of the source tables, which the collation step changes.
WITH src(table_name) AS (VALUES ('student'), ('person'), ('school'), ('student_school'), ('student_enrollment'))
SELECT lower(table_name) AS table_name, column_name, CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns
WHERE lower(table_name) IN (SELECT table_name FROM src) AND data_type = 'VARCHAR' AND NOT contains(lower(column_name), 'oid')
