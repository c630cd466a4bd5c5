-- Per school and recording month: rows, rows recorded 30+ days after enrolment, longest delay.
SELECT ENR_SKL_OID, CAST(date_trunc('month', ENR_LAST_MODIFIED) AS DATE) AS recorded_month,
       count(*) AS rows,
       count(*) FILTER (WHERE CAST(ENR_LAST_MODIFIED AS DATE) - ENR_ENROLLMENT_DATE >= 30) AS late_rows,
       CAST(max(CAST(ENR_LAST_MODIFIED AS DATE) - ENR_ENROLLMENT_DATE) AS INTEGER) AS max_delay_days
FROM student_enrollment GROUP BY ALL
