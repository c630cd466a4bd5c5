-- Dictionary problems that would break or silently change a load.
WITH src(table_name) AS (VALUES ('student'), ('person'), ('school'), ('student_school'), ('student_enrollment')),
tbl AS (
  SELECT t.TBL_OID, t.TBL_DATABASE_NAME, s.table_name AS src
  FROM data_table t LEFT JOIN src s ON lower(rtrim(t.TBL_DATABASE_NAME, ' ')) = s.table_name
),
fld AS (SELECT f.*, t.TBL_DATABASE_NAME, t.src FROM data_field f LEFT JOIN tbl t ON f.FLD_TBL_OID = t.TBL_OID),
cols AS (
  SELECT lower(table_name) AS table_name, lower(column_name) AS col
  FROM information_schema.columns WHERE lower(table_name) IN (SELECT table_name FROM src)
),
labelled AS (SELECT fld.*, c.FDD_OID, c.FDD_USER_NAME_SHORT AS label, c.FDD_ENABLED_IND AS en FROM fld LEFT JOIN data_field_config c ON c.FDD_FLD_OID = fld.FLD_OID),
outputs AS (
  SELECT FLD_OID, FLD_TBL_OID, TBL_DATABASE_NAME,
         lower(CASE WHEN label IS NOT NULL AND NOT starts_with(lower(label), 'field') AND NOT contains(lower(label), 'oid')
                         AND lower(rtrim(label, ' ')) <> 'id'
                    THEN CASE WHEN suffix(label, '?') THEN 'IS_' || substr(label, 1, length(label) - 1) ELSE replace(label, ' ', '_') END
                    ELSE FLD_DATABASE_NAME END) AS out_name
  FROM labelled WHERE coalesce(FLD_SYSTEM_USE_ONLY_IND, false) OR coalesce(en, false)
)
SELECT 'unknown_table' AS problem, TBL_DATABASE_NAME AS table_name, TBL_DATABASE_NAME AS name, CAST(1 AS BIGINT) AS rows FROM tbl WHERE src IS NULL
UNION ALL SELECT 'missing_column', TBL_DATABASE_NAME, FLD_DATABASE_NAME, 1 FROM fld
  WHERE src IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cols WHERE cols.table_name = fld.src AND cols.col = lower(fld.FLD_DATABASE_NAME))
UNION ALL SELECT 'no_config', TBL_DATABASE_NAME, FLD_DATABASE_NAME, 1 FROM fld
  WHERE NOT EXISTS (SELECT 1 FROM data_field_config c WHERE c.FDD_FLD_OID = fld.FLD_OID)
UNION ALL SELECT 'orphan_config', NULL, FDD_OID, 1 FROM data_field_config c
  WHERE NOT EXISTS (SELECT 1 FROM data_field f WHERE f.FLD_OID = c.FDD_FLD_OID)
UNION ALL SELECT 'two_labels', TBL_DATABASE_NAME, FLD_DATABASE_NAME, count(*) FROM labelled WHERE FDD_OID IS NOT NULL
  GROUP BY FLD_OID, TBL_DATABASE_NAME, FLD_DATABASE_NAME
  HAVING count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL SELECT 'name_collision', TBL_DATABASE_NAME, out_name, count(DISTINCT FLD_OID) FROM outputs
  GROUP BY FLD_TBL_OID, TBL_DATABASE_NAME, out_name HAVING count(DISTINCT FLD_OID) > 1
