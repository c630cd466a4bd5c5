-- One row per (field, label) of the source tables.
WITH src(table_name) AS (VALUES ('student'), ('person'), ('school'), ('student_school'), ('student_enrollment'))
SELECT s.table_name, t.TBL_DATABASE_NAME, t.TBL_OID, f.FLD_OID, f.FLD_DATABASE_NAME, f.FLD_SYSTEM_USE_ONLY_IND,
       c.FDD_OID, c.FDD_USER_NAME_SHORT, c.FDD_ENABLED_IND
FROM data_field f
JOIN data_table t ON f.FLD_TBL_OID = t.TBL_OID
JOIN src s ON lower(rtrim(t.TBL_DATABASE_NAME, ' ')) = s.table_name
JOIN data_field_config c ON c.FDD_FLD_OID = f.FLD_OID
