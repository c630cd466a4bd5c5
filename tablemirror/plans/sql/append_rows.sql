-- The 2019 enrolments, then those of 2019 and 2020 appended.
SELECT * FROM student_enrollment WHERE year(ENR_ENROLLMENT_DATE) = 2019
UNION ALL
SELECT * FROM student_enrollment WHERE year(ENR_ENROLLMENT_DATE) IN (2019, 2020)
