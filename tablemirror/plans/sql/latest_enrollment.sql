-- Per (student, school), the latest enrolment row.
SELECT ENR_STD_OID, ENR_SKL_OID, ENR_OID, ENR_ENROLLMENT_DATE, ENR_ENROLLMENT_TYPE, ENR_FIELDA_001, ENR_LAST_MODIFIED
FROM (
  SELECT *, row_number() OVER (PARTITION BY ENR_STD_OID, ENR_SKL_OID
                               ORDER BY ENR_ENROLLMENT_DATE DESC, ENR_LAST_MODIFIED DESC, ENR_OID DESC) AS rn
  FROM student_enrollment
  WHERE ENR_STD_OID IS NOT NULL AND ENR_SKL_OID IS NOT NULL AND ENR_ENROLLMENT_DATE IS NOT NULL
) WHERE rn = 1
