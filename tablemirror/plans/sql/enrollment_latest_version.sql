-- Latest recorded version per enrolment id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ENR_OID ORDER BY ENR_LAST_MODIFIED DESC) AS rn FROM student_enrollment
) WHERE rn = 1
