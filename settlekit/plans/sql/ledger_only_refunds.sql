-- Refund ledger rows that no refund statement row names.
SELECT * FROM refund_ledger l
WHERE NOT EXISTS (SELECT 1 FROM check_staged s
                  WHERE s.data_source_id = 3102 AND s.match_key_value = l.refund_sub_no)
