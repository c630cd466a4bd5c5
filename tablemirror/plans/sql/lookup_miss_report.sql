-- Students the person and school lookup cannot enrich.
SELECT * FROM (
  SELECT s.STD_OID,
         (s.STD_PSN_OID IS NULL OR NOT EXISTS (SELECT 1 FROM person p WHERE p.PSN_OID = s.STD_PSN_OID)) AS person_missing,
         (s.STD_SKL_OID IS NULL OR NOT EXISTS (SELECT 1 FROM school k WHERE k.SKL_OID = s.STD_SKL_OID)) AS school_missing
  FROM student s
) WHERE person_missing OR school_missing
