-- Staged rows under their declared types.
SELECT id, CAST(data_source_id AS INTEGER) AS data_source_id,
       CASE WHEN regexp_full_match(CAST(execute_date AS VARCHAR), '[0-9]{8}')
            THEN TRY_CAST(substr(CAST(execute_date AS VARCHAR), 1, 4) || '-' || substr(CAST(execute_date AS VARCHAR), 5, 2)
                          || '-' || substr(CAST(execute_date AS VARCHAR), 7, 2) AS DATE) END AS execute_date,
       match_key_value, data, checked
FROM check_staged
