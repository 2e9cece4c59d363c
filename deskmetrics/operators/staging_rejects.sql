SELECT *,
       CASE WHEN inc_number IS NULL AND inc_sys_created_on IS NULL THEN 'missing both'
            WHEN inc_number IS NULL THEN 'missing number'
            ELSE 'missing created time' END AS reason
FROM raw
WHERE inc_number IS NULL OR inc_sys_created_on IS NULL
