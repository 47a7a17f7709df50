-- Chosen columns of the staged table, all rows.
SELECT id, match_key_value, data FROM check_staged
