-- Per source column: kept by the replica, and its output name.
WITH src(table_name) AS (VALUES ('student'), ('person'), ('school'), ('student_school'), ('student_enrollment')),
res AS (
  SELECT s.table_name, f.FLD_DATABASE_NAME, f.FLD_SYSTEM_USE_ONLY_IND AS sys, c.FDD_USER_NAME_SHORT AS label, c.FDD_ENABLED_IND AS en
  FROM data_field f
  JOIN data_table t ON f.FLD_TBL_OID = t.TBL_OID
  JOIN src s ON lower(rtrim(t.TBL_DATABASE_NAME, ' ')) = s.table_name
  JOIN data_field_config c ON c.FDD_FLD_OID = f.FLD_OID
),
cols AS (
  SELECT lower(table_name) AS table_name, column_name, CAST(ordinal_position AS INTEGER) AS position
  FROM information_schema.columns WHERE lower(table_name) IN (SELECT table_name FROM src)
),
has_fields AS (SELECT DISTINCT table_name FROM res),
active AS (
  SELECT table_name, lower(FLD_DATABASE_NAME) AS col,
         max(CASE WHEN label IS NOT NULL AND NOT starts_with(lower(label), 'field') AND NOT contains(lower(label), 'oid')
                       AND lower(rtrim(label, ' ')) <> 'id'
                  THEN CASE WHEN suffix(label, '?') THEN 'IS_' || substr(label, 1, length(label) - 1) ELSE replace(label, ' ', '_') END
             END) AS new_name
  FROM res WHERE coalesce(sys, false) OR coalesce(en, false)
  GROUP BY 1, 2
)
SELECT c.table_name, c.column_name, c.position,
       (h.table_name IS NULL OR a.col IS NOT NULL) AS kept,
       CASE WHEN h.table_name IS NULL THEN c.column_name
            WHEN a.col IS NULL THEN NULL
            ELSE coalesce(a.new_name, c.column_name) END AS output_name
FROM cols c
LEFT JOIN has_fields h ON h.table_name = c.table_name
LEFT JOIN active a ON a.table_name = c.table_name AND a.col = lower(c.column_name)
