-- Rows and declared columns per source table.
SELECT 'student' AS table_name, count(*) AS row_count, 25 AS column_count FROM student
UNION ALL SELECT 'person', count(*), 13 FROM person
UNION ALL SELECT 'school', count(*), 7 FROM school
UNION ALL SELECT 'student_school', count(*), 7 FROM student_school
UNION ALL SELECT 'student_enrollment', count(*), 12 FROM student_enrollment
