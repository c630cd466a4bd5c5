-- Every student column, then empty slots and the load time.
SELECT s.*, CAST(NULL AS VARCHAR) AS Legal_Surname, CAST(NULL AS VARCHAR) AS Legal_Firstname,
       CAST(NULL AS VARCHAR) AS psn_email_01, CAST(NULL AS VARCHAR) AS psn_gender_code, CAST(NULL AS DATE) AS psn_dob,
       CAST(NULL AS BOOLEAN) AS Catholic_, CAST(NULL AS VARCHAR) AS Status_in_Canada, CAST(NULL AS VARCHAR) AS CurrentSchool,
       CAST(NULL AS VARCHAR) AS Arrival_Status, CAST(NULL AS VARCHAR) AS Surname, CAST(NULL AS VARCHAR) AS Firstname,
       CAST(NULL AS INTEGER) AS Isidore, TIMESTAMP '2025-01-06 07:00:00' AS timestamp,
       CAST(NULL AS VARCHAR) AS Delivery_Model, CAST(NULL AS VARCHAR) AS Extended
FROM student s
