-- Verdict counts and exact totals per source, execute date and reason.
WITH verdicts AS (
  (WITH staged AS (
  SELECT id, data_source_id, execute_date, match_key_value, data,
         CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS obj
  FROM check_staged
  WHERE data_source_id = 3101 AND checked = false
),
ledger AS (
  SELECT third_serial AS k, channel_actual_amount AS cents, pay_num AS order_no FROM (
    SELECT *, row_number() OVER (PARTITION BY third_serial ORDER BY seq DESC, channel_actual_amount DESC NULLS FIRST, pay_num DESC NULLS FIRST) AS rn
    FROM pay_ledger
  ) t WHERE rn = 1
),
joined AS (
  SELECT s.*, json_extract_string(s.obj, '$.amount') AS amount_text,
         l.k IS NOT NULL AS found, l.cents, l.order_no,
         CASE WHEN l.k IS NOT NULL THEN CAST(CAST(l.cents AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,18)) END AS ledger_amount
  FROM staged s LEFT JOIN ledger l ON l.k = s.match_key_value
),
judged AS (
  SELECT *, TRY_CAST(amount_text AS DECIMAL(38,18)) AS amount_exact,
         CASE WHEN obj IS NULL THEN 'bad_payload'
              WHEN amount_text IS NULL OR amount_text = '' THEN 'amount_missing'
              WHEN TRY_CAST(amount_text AS DECIMAL(38,18)) IS NULL THEN 'bad_payload'
              WHEN NOT found THEN 'ledger_missing'
              WHEN cents IS NULL THEN 'ledger_amount_missing'
              WHEN TRY_CAST(amount_text AS DECIMAL(38,18)) = ledger_amount THEN 'matched'
              ELSE 'amount_mismatch' END AS reason
  FROM joined
)
SELECT id, data_source_id, execute_date, match_key_value,
       CASE WHEN obj IS NOT NULL THEN amount_exact END AS amount,
       ledger_amount,
       CASE WHEN found THEN order_no END AS order_no,
       CASE WHEN reason = 'matched' THEN 1 ELSE 0 END AS result,
       reason
FROM judged)
  UNION ALL
  (WITH staged AS (
  SELECT id, data_source_id, execute_date, match_key_value, data,
         CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS obj
  FROM check_staged
  WHERE data_source_id = 3102 AND checked = false
),
ledger AS (
  SELECT refund_sub_no AS k, refund_amount AS cents, refund_channel_settle_no AS order_no FROM (
    SELECT *, row_number() OVER (PARTITION BY refund_sub_no ORDER BY seq DESC, refund_amount DESC NULLS FIRST, refund_channel_settle_no DESC NULLS FIRST) AS rn
    FROM refund_ledger
  ) t WHERE rn = 1
),
joined AS (
  SELECT s.*, json_extract_string(s.obj, '$.amount') AS amount_text,
         l.k IS NOT NULL AS found, l.cents, l.order_no,
         CASE WHEN l.k IS NOT NULL THEN CAST(CAST(l.cents AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,18)) END AS ledger_amount
  FROM staged s LEFT JOIN ledger l ON l.k = s.match_key_value
),
judged AS (
  SELECT *, TRY_CAST(amount_text AS DECIMAL(38,18)) AS amount_exact,
         CASE WHEN obj IS NULL THEN 'bad_payload'
              WHEN amount_text IS NULL OR amount_text = '' THEN 'amount_missing'
              WHEN TRY_CAST(amount_text AS DECIMAL(38,18)) IS NULL THEN 'bad_payload'
              WHEN NOT found THEN 'ledger_missing'
              WHEN cents IS NULL THEN 'ledger_amount_missing'
              WHEN TRY_CAST(amount_text AS DECIMAL(38,18)) = ledger_amount THEN 'matched'
              ELSE 'amount_mismatch' END AS reason
  FROM joined
)
SELECT id, data_source_id, execute_date, match_key_value,
       CASE WHEN obj IS NOT NULL THEN amount_exact END AS amount,
       ledger_amount,
       CASE WHEN found THEN order_no END AS order_no,
       CASE WHEN reason = 'matched' THEN 1 ELSE 0 END AS result,
       reason
FROM judged)
)
SELECT data_source_id, execute_date, reason, count(*) AS n,
       CAST(sum(amount) AS DECIMAL(38,18)) AS statement_total,
       CAST(sum(ledger_amount) AS DECIMAL(38,18)) AS ledger_total
FROM verdicts GROUP BY data_source_id, execute_date, reason
