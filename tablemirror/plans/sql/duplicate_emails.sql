-- E-mail addresses shared by several person rows, case and trailing spaces ignored.
SELECT lower(rtrim(PSN_EMAIL_01, ' ')) AS email, count(*) AS persons
FROM person WHERE PSN_EMAIL_01 IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
