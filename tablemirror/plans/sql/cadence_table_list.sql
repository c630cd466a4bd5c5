-- Per cadence, upper-case names of flagged tables in lower-case code-point order.
WITH cad(cadence) AS (VALUES ('half'), ('hourly'), ('daily')),
flagged AS (
  SELECT 'half' AS cadence, table_name FROM replication_control WHERE coalesce(half, false) AND table_name IS NOT NULL
  UNION ALL SELECT 'hourly', table_name FROM replication_control WHERE coalesce(hourly, false) AND table_name IS NOT NULL
  UNION ALL SELECT 'daily', table_name FROM replication_control WHERE coalesce(daily, false) AND table_name IS NOT NULL
)
SELECT cad.cadence,
       (SELECT string_agg(upper(f.table_name), ',' ORDER BY lower(f.table_name)) FROM flagged f WHERE f.cadence = cad.cadence) AS table_list
FROM cad
