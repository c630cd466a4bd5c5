-- Manifest of the empty replicas: no rows, conformed column counts.
SELECT 'person' AS table_name, CAST(0 AS BIGINT) AS row_count, 12 AS column_count
UNION ALL SELECT 'school', 0, 6
UNION ALL SELECT 'student', 0, 23
UNION ALL SELECT 'student_enrollment', 0, 11
UNION ALL SELECT 'student_school', 0, 7
