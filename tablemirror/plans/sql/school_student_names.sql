-- Per home school, upper-cased display names in lower-case name order.
SELECT STD_SKL_OID, string_agg(upper(STD_NAME_VIEW), ',' ORDER BY lower(STD_NAME_VIEW)) AS names
FROM student GROUP BY STD_SKL_OID
