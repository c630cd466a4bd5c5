-- Active fields of source tables whose label qualifies as a column name.
WITH src(table_name) AS (VALUES ('student'), ('person'), ('school'), ('student_school'), ('student_enrollment'))
SELECT s.table_name, f.FLD_DATABASE_NAME, c.FDD_OID, c.FDD_USER_NAME_SHORT
FROM data_field f
JOIN data_table t ON f.FLD_TBL_OID = t.TBL_OID
JOIN src s ON lower(rtrim(t.TBL_DATABASE_NAME, ' ')) = s.table_name
JOIN data_field_config c ON c.FDD_FLD_OID = f.FLD_OID
WHERE (coalesce(f.FLD_SYSTEM_USE_ONLY_IND, false) OR coalesce(c.FDD_ENABLED_IND, false))
  AND c.FDD_USER_NAME_SHORT IS NOT NULL
  AND NOT starts_with(lower(c.FDD_USER_NAME_SHORT), 'field')
  AND NOT contains(lower(c.FDD_USER_NAME_SHORT), 'oid')
  AND lower(rtrim(c.FDD_USER_NAME_SHORT, ' ')) <> 'id'
