-- One schedule row per source table named in the control table.
WITH src(table_name) AS (VALUES ('student'), ('person'), ('school'), ('student_school'), ('student_enrollment'))
SELECT s.table_name,
       bool_or(coalesce(c.half, false)) AS half,
       bool_or(coalesce(c.hourly, false)) AS hourly,
       bool_or(coalesce(c.daily, false)) AS daily,
       count(*) AS control_rows
FROM replication_control c JOIN src s ON lower(rtrim(c.table_name, ' ')) = s.table_name
GROUP BY s.table_name
