-- Ids occurring more than once in the lookup tables.
SELECT 'student' AS table_name, STD_OID AS key, count(*) AS rows FROM student WHERE STD_OID IS NOT NULL GROUP BY STD_OID HAVING count(*) > 1
UNION ALL SELECT 'person', PSN_OID, count(*) FROM person WHERE PSN_OID IS NOT NULL GROUP BY PSN_OID HAVING count(*) > 1
UNION ALL SELECT 'school', SKL_OID, count(*) FROM school WHERE SKL_OID IS NOT NULL GROUP BY SKL_OID HAVING count(*) > 1
