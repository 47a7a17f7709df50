-- Unchecked and checked staged rows per source and execute date.
SELECT data_source_id, execute_date,
       CAST(count(*) FILTER (WHERE NOT checked) AS BIGINT) AS n_unchecked,
       CAST(count(*) FILTER (WHERE checked) AS BIGINT) AS n_checked
FROM check_staged GROUP BY data_source_id, execute_date
