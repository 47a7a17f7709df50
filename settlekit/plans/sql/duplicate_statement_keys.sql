-- Non-NULL match keys on two or more staged rows of a source.
SELECT data_source_id, match_key_value, count(*) AS n_rows, list_sort(list(id)) AS ids
FROM check_staged WHERE match_key_value IS NOT NULL
GROUP BY data_source_id, match_key_value HAVING count(*) >= 2
