-- Manifest of the replicas the load writes.
SELECT 'school' AS table_name, count(*) AS row_count, 6 AS column_count FROM school
UNION ALL SELECT 'student', count(*), 23 FROM student
UNION ALL SELECT 'student_enrollment', count(*), 11 FROM student_enrollment
