-- Payment ledger rows named by an unchecked payment statement row.
SELECT * FROM pay_ledger l
WHERE EXISTS (SELECT 1 FROM check_staged s
              WHERE s.data_source_id = 3101 AND NOT s.checked AND s.match_key_value = l.third_serial)
