-- Students and occurrences per alert code, case and trailing spaces ignored.
WITH parts AS (
  SELECT STD_OID, string_split(STD_ALERT_VIEW, ',') AS p, suffix(STD_ALERT_VIEW, ',') AS trail
  FROM student WHERE STD_ALERT_VIEW IS NOT NULL
),
lists AS (SELECT STD_OID, CASE WHEN trail THEN p[1:len(p) - 1] ELSE p END AS items FROM parts),
items AS (
  SELECT STD_OID, CAST(unnest(generate_series(1, len(items))) AS INTEGER) AS position, unnest(items) AS item FROM lists
)
SELECT lower(rtrim(item, ' ')) AS code, count(DISTINCT STD_OID) AS students, count(*) AS occurrences
FROM items GROUP BY 1
