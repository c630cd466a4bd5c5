-- Isidore flag per student once the whole membership stream is processed.
SELECT s.STD_OID,
       CASE WHEN EXISTS (
         SELECT 1 FROM student_school m JOIN school k ON m.SSK_SKL_OID = k.SKL_OID
         WHERE m.SSK_STD_OID = s.STD_OID AND contains(lower(k.SKL_SCHOOL_NAME), 'isidore')
           AND lower(rtrim(m.SSK_FIELDA_001, ' ')) = 'arrived'
           AND m.SSK_START_DATE <= DATE '2024-01-15' AND DATE '2024-01-15' <= m.SSK_END_DATE
       ) THEN 1 END AS Isidore
FROM student s
