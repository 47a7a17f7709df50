-- First undeleted fund detail (least seq) of each card serial.
SELECT card_fund_serial_id, is_deleted, out_biz_id, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY card_fund_serial_id ORDER BY seq, out_biz_id) AS rn
  FROM fund_details WHERE is_deleted = 0
) t WHERE rn = 1
