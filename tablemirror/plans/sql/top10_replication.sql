-- Manifest of the replicas the load writes.
SELECT 'person' AS table_name, least(count(*), 10) AS row_count, 12 AS column_count FROM person
UNION ALL SELECT 'school', least(count(*), 10), 6 FROM school
UNION ALL SELECT 'student', least(count(*), 10), 23 FROM student
UNION ALL SELECT 'student_enrollment', least(count(*), 10), 11 FROM student_enrollment
UNION ALL SELECT 'student_school', least(count(*), 10), 7 FROM student_school
