-- person under its dictionary names, nothing dropped.
SELECT PSN_OID, PSN_NAME_LAST AS Last_Name, PSN_NAME_FIRST AS First_Name, PSN_NAME_MIDDLE,
       PSN_FIELDA_001 AS Legal_Last_Name, PSN_FIELDA_002 AS Legal_First_Name, PSN_EMAIL_01 AS Email1,
       PSN_GENDER_CODE AS Gender, PSN_DOB AS DOB, PSN_FIELDB_001 AS IS_Catholic, PSN_FIELDA_010 AS Status_in_Canada,
       PSN_PHONE_01 AS Parent_s_Phone, PSN_ADRS_VIEW
FROM person
