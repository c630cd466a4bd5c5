-- Person rows that a chain of matches connects, by walking all links from each row.
WITH RECURSIVE p AS (
  SELECT PSN_OID AS id, lower(trim(PSN_NAME_LAST, ' ')) AS last, lower(trim(PSN_NAME_FIRST, ' ')) AS first,
         PSN_DOB AS dob, nullif(lower(trim(PSN_EMAIL_01, ' ')), '') AS email, nullif(lower(trim(PSN_PHONE_01, ' ')), '') AS phone
  FROM person
  WHERE trim(PSN_NAME_LAST, ' ') <> '' AND trim(PSN_NAME_FIRST, ' ') <> ''
),
numbered AS (SELECT row_number() OVER () AS row, * FROM p),
links AS (
  SELECT a.id AS a, b.id AS b FROM numbered a JOIN numbered b
  ON a.last = b.last AND a.first = b.first AND a.row <> b.row AND (a.dob = b.dob OR a.email = b.email OR a.phone = b.phone)
),
reached AS (
  SELECT DISTINCT a AS id, a AS seen FROM links
  UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.seen
),
members AS (SELECT id, min(seen) AS group_oid FROM reached GROUP BY id),
grouped AS (SELECT person.PSN_OID, group_oid FROM person JOIN members ON id = PSN_OID)
SELECT PSN_OID, group_oid, count(*) OVER (PARTITION BY group_oid) AS group_rows,
       (SELECT count(*) FROM student WHERE STD_PSN_OID = PSN_OID) AS student_rows
FROM grouped
