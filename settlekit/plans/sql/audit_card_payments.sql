-- One card-audit verdict per fund serial.
WITH cards AS (
  SELECT id, out_biz_id, shop_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq, out_biz_id, shop_id) AS rn
    FROM user_cards WHERE is_deleted = 0 AND is_pre_released = 1
  ) t WHERE rn = 1
),
trades AS (
  SELECT shard, trade_id, parent_trade_id, tags FROM (
    SELECT *, row_number() OVER (PARTITION BY shard, trade_id ORDER BY seq, parent_trade_id, tags) AS rn
    FROM shop_trades
  ) t WHERE rn = 1
),
details AS (
  SELECT card_fund_serial_id, out_biz_id FROM (
    SELECT *, row_number() OVER (PARTITION BY card_fund_serial_id ORDER BY seq, out_biz_id) AS rn
    FROM fund_details WHERE is_deleted = 0
  ) t WHERE rn = 1
),
base AS (
  SELECT s.id AS serial_id, TRY_CAST(trim(s.serial_direction) AS INTEGER) AS direction,
         c.id IS NOT NULL AS c_found, c.out_biz_id AS c_out, 
         CASE WHEN c.id IS NOT NULL AND c.shop_id IS NOT NULL THEN
           CAST(abs((CASE WHEN c.shop_id = '' THEN 0 ELSE CAST(CASE WHEN list_reduce(
         flatten(list_transform(string_split(c.shop_id, ''), lambda c:
           CASE WHEN unicode(c) > 65535
                THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]
                ELSE [unicode(c)] END)),
         lambda h, u: (h * 31 + u) % 4294967296, CAST(0 AS BIGINT)) >= 2147483648 THEN list_reduce(
         flatten(list_transform(string_split(c.shop_id, ''), lambda c:
           CASE WHEN unicode(c) > 65535
                THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]
                ELSE [unicode(c)] END)),
         lambda h, u: (h * 31 + u) % 4294967296, CAST(0 AS BIGINT)) - 4294967296 ELSE list_reduce(
         flatten(list_transform(string_split(c.shop_id, ''), lambda c:
           CASE WHEN unicode(c) > 65535
                THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]
                ELSE [unicode(c)] END)),
         lambda h, u: (h * 31 + u) % 4294967296, CAST(0 AS BIGINT)) END AS INTEGER) END) % 64) AS INTEGER) END AS card_shard
  FROM card_serials s LEFT JOIN cards c ON c.id = s.card_id
),
looked AS (
  SELECT b.*, i.trade_id IS NOT NULL AS i_found, i.trade_id AS i_trade_id, i.parent_trade_id AS i_parent,
         i.tags AS i_tags, d.card_fund_serial_id IS NOT NULL AS d_found,
         u.trade_id IS NOT NULL AS u_found, u.trade_id AS u_trade_id, u.parent_trade_id AS u_parent
  FROM base b
  LEFT JOIN trades i ON i.shard = b.card_shard AND i.trade_id = b.c_out
  LEFT JOIN details d ON d.card_fund_serial_id = b.serial_id
  LEFT JOIN trades u ON u.shard = b.card_shard AND u.trade_id = d.out_biz_id
),
staged AS (
  SELECT *,
    CASE WHEN direction IS NULL THEN 1
         WHEN direction <> 0 THEN 2
         WHEN NOT c_found THEN 3
         WHEN NOT i_found THEN 4
         WHEN NOT coalesce(list_bool_or(list_transform(string_split(coalesce(i_tags, ''), ','),
                lambda x: coalesce(TRY_CAST(trim(x) AS INTEGER) = 118, false))), false) THEN 5
         WHEN NOT d_found THEN 6
         WHEN NOT u_found THEN 7
         WHEN i_parent IS NOT DISTINCT FROM u_parent THEN 8
         ELSE 9 END AS stage
  FROM looked
),
audit AS (
  SELECT serial_id,
         CASE WHEN stage IN (2, 3, 8) THEN 200 ELSE 500 END AS code,
         CASE stage WHEN 1 THEN 'bad_input' WHEN 2 THEN 'not_card_payment' WHEN 3 THEN 'not_pre_released'
                    WHEN 4 THEN 'issue_trade_missing' WHEN 5 THEN 'issue_tag_missing' WHEN 6 THEN 'detail_missing'
                    WHEN 7 THEN 'use_trade_missing' WHEN 8 THEN 'same_trade' ELSE 'different_trade' END AS reason,
         CASE WHEN stage >= 4 THEN card_shard END AS card_shard,
         CASE WHEN stage >= 5 THEN i_trade_id END AS issue_trade_id,
         CASE WHEN stage >= 8 THEN u_trade_id END AS use_trade_id,
         CASE WHEN stage >= 5 THEN i_parent END AS issue_parent_trade_id,
         CASE WHEN stage >= 8 THEN u_parent END AS use_parent_trade_id
  FROM staged
)
SELECT * FROM audit
