-- Local student numbers held by two or more students.
SELECT STD_ID_LOCAL, count(*) AS students, string_agg(STD_OID, ',' ORDER BY STD_OID) AS student_ids
FROM student WHERE STD_ID_LOCAL IS NOT NULL
GROUP BY STD_ID_LOCAL HAVING count(*) >= 2
