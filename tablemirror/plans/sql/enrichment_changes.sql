-- Changes between the enrichments for run dates 2024-01-15 and 2024-06-17: only the membership
-- flag depends on the run date, so only Isidore can change.
WITH flagged AS (
  SELECT DISTINCT m.SSK_STD_OID AS STD_OID, d.as_of
  FROM student_school m JOIN school k ON m.SSK_SKL_OID = k.SKL_OID
  CROSS JOIN (VALUES (DATE '2024-01-15'), (DATE '2024-06-17')) AS d(as_of)
  WHERE contains(lower(k.SKL_SCHOOL_NAME), 'isidore') AND lower(rtrim(m.SSK_FIELDA_001, ' ')) = 'arrived'
    AND m.SSK_START_DATE <= d.as_of AND d.as_of <= m.SSK_END_DATE
),
states AS (
  SELECT s.STD_OID,
         EXISTS (SELECT 1 FROM flagged f WHERE f.STD_OID = s.STD_OID AND f.as_of = DATE '2024-01-15') AS f1,
         EXISTS (SELECT 1 FROM flagged f WHERE f.STD_OID = s.STD_OID AND f.as_of = DATE '2024-06-17') AS f2
  FROM student s
)
SELECT STD_OID, 'Isidore' AS column_name,
       CASE WHEN f1 THEN '1' END AS before, CASE WHEN f2 THEN '1' END AS after
FROM states WHERE f1 <> f2
