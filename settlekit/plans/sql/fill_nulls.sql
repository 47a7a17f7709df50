-- The payment ledger with NULL text as N/A and NULL amounts as 0.
SELECT coalesce(third_serial, 'N/A') AS third_serial,
       coalesce(channel_actual_amount, 0) AS channel_actual_amount,
       coalesce(pay_num, 'N/A') AS pay_num, seq
FROM pay_ledger
