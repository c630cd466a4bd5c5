-- Enrolment rows numbered per student in date order, with the group's size.
SELECT ENR_STD_OID, ENR_OID, ENR_ENROLLMENT_DATE, ENR_LAST_MODIFIED,
       row_number() OVER (PARTITION BY ENR_STD_OID
                          ORDER BY ENR_ENROLLMENT_DATE ASC NULLS FIRST, ENR_LAST_MODIFIED, ENR_OID) AS row_number,
       count(*) OVER (PARTITION BY ENR_STD_OID) AS group_rows
FROM student_enrollment
