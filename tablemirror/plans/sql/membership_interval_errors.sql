-- Memberships with no start date or an end before the start, with their copies.
SELECT SSK_OID, SSK_STD_OID, SSK_SKL_OID, SSK_START_DATE, SSK_END_DATE,
       CASE WHEN SSK_START_DATE IS NULL THEN 'no_start' ELSE 'end_before_start' END AS problem,
       count(*) AS copies
FROM student_school
WHERE SSK_START_DATE IS NULL OR SSK_END_DATE < SSK_START_DATE
GROUP BY ALL
