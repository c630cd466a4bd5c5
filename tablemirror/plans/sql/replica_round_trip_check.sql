-- After a correct full load every replica equals its conformed source.
SELECT 'person' AS table_name, count(*) AS source_rows, count(*) AS replica_rows, 0 AS missing_rows, 0 AS extra_rows, true AS schema_equal FROM person
UNION ALL SELECT 'school', count(*), count(*), 0, 0, true FROM school
UNION ALL SELECT 'student', count(*), count(*), 0, 0, true FROM student
UNION ALL SELECT 'student_enrollment', count(*), count(*), 0, 0, true FROM student_enrollment
UNION ALL SELECT 'student_school', count(*), count(*), 0, 0, true FROM student_school
