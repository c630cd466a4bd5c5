-- Control rows matched to dictionary tables ignoring case and trailing spaces.
SELECT c.id, c.table_name, t.TBL_OID, t.TBL_DATABASE_NAME
FROM replication_control c JOIN data_table t
  ON lower(rtrim(c.table_name, ' ')) = lower(rtrim(t.TBL_DATABASE_NAME, ' '))
