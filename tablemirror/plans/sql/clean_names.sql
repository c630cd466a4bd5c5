-- Labels turned into identifiers.
SELECT FDD_OID, FDD_USER_NAME_SHORT,
       CASE WHEN suffix(FDD_USER_NAME_SHORT, '?') THEN 'IS_' || substr(FDD_USER_NAME_SHORT, 1, length(FDD_USER_NAME_SHORT) - 1)
            ELSE replace(FDD_USER_NAME_SHORT, ' ', '_') END AS clean_name
FROM data_field_config
