-- The cadence lists split back into items (one trailing empty item dropped).
WITH cad(cadence) AS (VALUES ('half'), ('hourly'), ('daily')),
flagged AS (
  SELECT 'half' AS cadence, table_name FROM replication_control WHERE coalesce(half, false) AND table_name IS NOT NULL
  UNION ALL SELECT 'hourly', table_name FROM replication_control WHERE coalesce(hourly, false) AND table_name IS NOT NULL
  UNION ALL SELECT 'daily', table_name FROM replication_control WHERE coalesce(daily, false) AND table_name IS NOT NULL
),
lists AS (
  SELECT cad.cadence,
         (SELECT string_agg(upper(f.table_name), ',' ORDER BY lower(f.table_name)) FROM flagged f WHERE f.cadence = cad.cadence) AS table_list
  FROM cad
),
parts AS (
  SELECT cadence, string_split(table_list, ',') AS p, suffix(table_list, ',') AS trail FROM lists WHERE table_list IS NOT NULL
),
items AS (SELECT cadence, CASE WHEN trail THEN p[1:len(p) - 1] ELSE p END AS items FROM parts)
SELECT cadence, CAST(unnest(generate_series(1, len(items))) AS INTEGER) AS position, unnest(items) AS item FROM items
