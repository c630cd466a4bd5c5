-- Problems of the control table.
WITH src(table_name) AS (VALUES ('student'), ('person'), ('school'), ('student_school'), ('student_enrollment')),
named AS (
  SELECT c.*, s.table_name AS src FROM replication_control c
  LEFT JOIN src s ON lower(rtrim(c.table_name, ' ')) = s.table_name
  WHERE c.table_name IS NOT NULL
)
SELECT 'null_name' AS problem, id, CAST(NULL AS VARCHAR) AS table_name, CAST(1 AS BIGINT) AS rows FROM replication_control WHERE table_name IS NULL
UNION ALL SELECT 'unknown_table', min(id), table_name, count(*) FROM named WHERE src IS NULL GROUP BY table_name
UNION ALL SELECT 'repeated_table', NULL, src, count(*) FROM named WHERE src IS NOT NULL GROUP BY src HAVING count(*) > 1
UNION ALL SELECT 'repeated_id', id, NULL, count(*) FROM replication_control GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'no_cadence', id, table_name, count(*) FROM replication_control
  WHERE table_name IS NOT NULL AND NOT (coalesce(half, false) OR coalesce(hourly, false) OR coalesce(daily, false))
  GROUP BY id, table_name
