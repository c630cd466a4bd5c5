-- Active students whose candidate enrolments disagree on arrival status.
WITH cand AS (
  SELECT s.STD_OID, e.ENR_ENROLLMENT_DATE AS d, e.ENR_FIELDA_001 AS v
  FROM student s JOIN student_enrollment e ON e.ENR_STD_OID = s.STD_OID AND e.ENR_SKL_OID = s.STD_SKL_OID
  WHERE lower(rtrim(s.STD_ENROLLMENT_STATUS, ' ')) = 'active' AND e.ENR_ENROLLMENT_DATE >= DATE '2020-09-08'
),
agg AS (
  SELECT STD_OID, count(*) AS candidate_rows,
         count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS distinct_values
  FROM cand GROUP BY STD_OID
),
best AS (SELECT STD_OID, v, row_number() OVER (PARTITION BY STD_OID ORDER BY d DESC, v ASC NULLS LAST) AS rn FROM cand)
SELECT a.STD_OID, a.candidate_rows, CAST(a.distinct_values AS BIGINT) AS distinct_values, b.v AS chosen
FROM agg a JOIN best b ON b.STD_OID = a.STD_OID AND b.rn = 1
WHERE a.distinct_values > 1
