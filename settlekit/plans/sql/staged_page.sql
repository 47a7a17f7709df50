-- Page 0 (1000 rows) of unchecked payment statement rows in id order.
SELECT * FROM check_staged WHERE data_source_id = 3101 AND NOT checked
ORDER BY id LIMIT 1000 OFFSET 0
