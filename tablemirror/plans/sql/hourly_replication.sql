-- Manifest of the replicas the load writes.
SELECT 'person' AS table_name, count(*) AS row_count, 12 AS column_count FROM person
UNION ALL SELECT 'student', count(*), 23 FROM student
