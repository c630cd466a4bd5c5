-- school without its column that has no active field.
SELECT SKL_OID, SKL_ORG_OID_1, SKL_SCHOOL_ID, SKL_SCHOOL_NAME, SKL_SCHOOL_LEVEL_CODE, SKL_INACTIVE_IND FROM school
