-- Arrival status of an active student's latest enrolment at the current school since 2020-09-08.
WITH cand AS (
  SELECT s.STD_OID, e.ENR_ENROLLMENT_DATE AS d, e.ENR_FIELDA_001 AS v
  FROM student s JOIN student_enrollment e ON e.ENR_STD_OID = s.STD_OID AND e.ENR_SKL_OID = s.STD_SKL_OID
  WHERE lower(rtrim(s.STD_ENROLLMENT_STATUS, ' ')) = 'active' AND e.ENR_ENROLLMENT_DATE >= DATE '2020-09-08'
),
best AS (
  SELECT STD_OID, v, row_number() OVER (PARTITION BY STD_OID ORDER BY d DESC, v ASC NULLS LAST) AS rn FROM cand
),
flagged AS (
  SELECT DISTINCT m.SSK_STD_OID AS STD_OID
  FROM student_school m JOIN school k ON m.SSK_SKL_OID = k.SKL_OID
  WHERE contains(lower(k.SKL_SCHOOL_NAME), 'isidore') AND lower(rtrim(m.SSK_FIELDA_001, ' ')) = 'arrived'
    AND m.SSK_START_DATE <= DATE '2024-01-15' AND DATE '2024-01-15' <= m.SSK_END_DATE
),
enriched AS (
  SELECT s.STD_OID,
         CASE WHEN p.PSN_OID IS NOT NULL AND k.SKL_OID IS NOT NULL THEN p.PSN_FIELDA_001 END AS Legal_Surname,
         CASE WHEN p.PSN_OID IS NOT NULL AND k.SKL_OID IS NOT NULL THEN p.PSN_FIELDA_002 END AS Legal_Firstname,
         CASE WHEN p.PSN_OID IS NOT NULL AND k.SKL_OID IS NOT NULL THEN p.PSN_EMAIL_01 END AS psn_email_01,
         CASE WHEN p.PSN_OID IS NOT NULL AND k.SKL_OID IS NOT NULL THEN p.PSN_GENDER_CODE END AS psn_gender_code,
         CASE WHEN p.PSN_OID IS NOT NULL AND k.SKL_OID IS NOT NULL THEN p.PSN_DOB END AS psn_dob,
         CASE WHEN p.PSN_OID IS NOT NULL AND k.SKL_OID IS NOT NULL THEN p.PSN_FIELDB_001 END AS Catholic_,
         CASE WHEN p.PSN_OID IS NOT NULL AND k.SKL_OID IS NOT NULL THEN p.PSN_FIELDA_010 END AS Status_in_Canada,
         CASE WHEN p.PSN_OID IS NOT NULL AND k.SKL_OID IS NOT NULL THEN k.SKL_SCHOOL_ID END AS CurrentSchool,
         b.v AS Arrival_Status,
         CASE WHEN p.PSN_OID IS NOT NULL AND k.SKL_OID IS NOT NULL THEN p.PSN_NAME_LAST END AS Surname,
         CASE WHEN p.PSN_OID IS NOT NULL AND k.SKL_OID IS NOT NULL THEN p.PSN_NAME_FIRST END AS Firstname,
         CASE WHEN f.STD_OID IS NOT NULL THEN 1 END AS Isidore,
         TIMESTAMP '2025-01-06 07:00:00' AS timestamp,
         CAST(NULL AS VARCHAR) AS Delivery_Model,
         CAST(NULL AS VARCHAR) AS Extended
  FROM student s
  LEFT JOIN person p ON p.PSN_OID = s.STD_PSN_OID
  LEFT JOIN school k ON k.SKL_OID = s.STD_SKL_OID
  LEFT JOIN best b ON b.STD_OID = s.STD_OID AND b.rn = 1
  LEFT JOIN flagged f ON f.STD_OID = s.STD_OID
)
SELECT STD_OID, Arrival_Status FROM enriched
