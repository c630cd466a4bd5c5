-- Per reference, rows whose id names no existing row, distinct such ids, and rows with no id.
WITH refs AS (
  SELECT 'student' AS table_name, 'STD_PSN_OID' AS column_name, 'person' AS target_table, STD_PSN_OID AS id,
         STD_PSN_OID IN (SELECT PSN_OID FROM person) AS found FROM student
  UNION ALL SELECT 'student', 'STD_SKL_OID', 'school', STD_SKL_OID, STD_SKL_OID IN (SELECT SKL_OID FROM school) FROM student
  UNION ALL SELECT 'student_school', 'SSK_STD_OID', 'student', SSK_STD_OID, SSK_STD_OID IN (SELECT STD_OID FROM student) FROM student_school
  UNION ALL SELECT 'student_school', 'SSK_SKL_OID', 'school', SSK_SKL_OID, SSK_SKL_OID IN (SELECT SKL_OID FROM school) FROM student_school
  UNION ALL SELECT 'student_enrollment', 'ENR_STD_OID', 'student', ENR_STD_OID, ENR_STD_OID IN (SELECT STD_OID FROM student) FROM student_enrollment
  UNION ALL SELECT 'student_enrollment', 'ENR_SKL_OID', 'school', ENR_SKL_OID, ENR_SKL_OID IN (SELECT SKL_OID FROM school) FROM student_enrollment
)
SELECT table_name, column_name, target_table,
       count(*) FILTER (WHERE id IS NOT NULL AND NOT found) AS dangling_rows,
       count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND NOT found) AS dangling_ids,
       count(*) FILTER (WHERE id IS NULL) AS null_rows
FROM refs GROUP BY table_name, column_name, target_table
