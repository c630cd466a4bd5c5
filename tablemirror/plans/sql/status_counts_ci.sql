-- Students per status class, case and trailing spaces ignored.
SELECT lower(rtrim(STD_ENROLLMENT_STATUS, ' ')) AS status, count(*) AS students FROM student GROUP BY 1
