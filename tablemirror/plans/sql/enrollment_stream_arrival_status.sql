-- Arrival status per student once the whole enrolment stream is processed.
WITH cand AS (
  SELECT s.STD_OID, e.ENR_ENROLLMENT_DATE AS d, e.ENR_FIELDA_001 AS v
  FROM student s JOIN student_enrollment e ON e.ENR_STD_OID = s.STD_OID AND e.ENR_SKL_OID = s.STD_SKL_OID
  WHERE lower(rtrim(s.STD_ENROLLMENT_STATUS, ' ')) = 'active' AND e.ENR_ENROLLMENT_DATE >= DATE '2020-09-08'
),
best AS (SELECT STD_OID, v, row_number() OVER (PARTITION BY STD_OID ORDER BY d DESC, v ASC NULLS LAST) AS rn FROM cand)
SELECT s.STD_OID, b.v AS Arrival_Status FROM student s LEFT JOIN best b ON b.STD_OID = s.STD_OID AND b.rn = 1
