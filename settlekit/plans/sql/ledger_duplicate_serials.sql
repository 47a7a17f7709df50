-- Payment serials loaded more than once, with their amounts in load order.
SELECT third_serial, count(*) AS n_rows,
       CAST(count(DISTINCT channel_actual_amount) + max(CASE WHEN channel_actual_amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_amounts,
       arg_max(channel_actual_amount, seq) AS latest_amount,
       list(channel_actual_amount ORDER BY seq, channel_actual_amount NULLS FIRST) AS amounts
FROM pay_ledger GROUP BY third_serial HAVING count(*) >= 2
