-- Payment ledger rows that no payment statement row names.
SELECT * FROM pay_ledger l
WHERE NOT EXISTS (SELECT 1 FROM check_staged s
                  WHERE s.data_source_id = 3101 AND s.match_key_value = l.third_serial)
