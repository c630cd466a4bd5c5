-- Students with an arrived membership covering 2024-01-15, per school.
SELECT k.SKL_OID, k.SKL_SCHOOL_NAME, count(DISTINCT m.SSK_STD_OID) AS members
FROM student_school m JOIN school k ON k.SKL_OID = m.SSK_SKL_OID
WHERE lower(rtrim(m.SSK_FIELDA_001, ' ')) = 'arrived'
  AND m.SSK_START_DATE <= DATE '2024-01-15' AND DATE '2024-01-15' <= m.SSK_END_DATE
GROUP BY k.SKL_OID, k.SKL_SCHOOL_NAME
