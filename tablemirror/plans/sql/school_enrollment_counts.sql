-- Enrolment rows and distinct students per school, with its name.
SELECT e.ENR_SKL_OID, k.SKL_SCHOOL_NAME AS school_name, count(*) AS enrollment_rows, count(DISTINCT e.ENR_STD_OID) AS students
FROM student_enrollment e LEFT JOIN school k ON k.SKL_OID = e.ENR_SKL_OID
GROUP BY e.ENR_SKL_OID, k.SKL_SCHOOL_NAME
