-- Distinct enrolment rows.
SELECT DISTINCT * FROM student_enrollment
