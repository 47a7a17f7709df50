-- The latest loaded payment ledger row per channel serial.
SELECT third_serial, channel_actual_amount, pay_num, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY third_serial
                               ORDER BY seq DESC, channel_actual_amount DESC NULLS FIRST, pay_num DESC NULLS FIRST) AS rn
  FROM pay_ledger
) t WHERE rn = 1
