-- Students whose status is 'Active' ignoring case and trailing spaces.
SELECT STD_OID, STD_ENROLLMENT_STATUS, STD_SKL_OID FROM student
WHERE lower(rtrim(STD_ENROLLMENT_STATUS, ' ')) = 'active'
