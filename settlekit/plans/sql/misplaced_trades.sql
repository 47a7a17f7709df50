-- Trades named by cards that their shop's shard does not hold.
WITH shops AS (SELECT DISTINCT shop_id FROM user_cards WHERE shop_id IS NOT NULL),
h AS (SELECT shop_id, CASE WHEN shop_id = '' THEN 0 ELSE CAST(CASE WHEN list_reduce(
         flatten(list_transform(string_split(shop_id, ''), lambda c:
           CASE WHEN unicode(c) > 65535
                THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]
                ELSE [unicode(c)] END)),
         lambda h, u: (h * 31 + u) % 4294967296, CAST(0 AS BIGINT)) >= 2147483648 THEN list_reduce(
         flatten(list_transform(string_split(shop_id, ''), lambda c:
           CASE WHEN unicode(c) > 65535
                THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]
                ELSE [unicode(c)] END)),
         lambda h, u: (h * 31 + u) % 4294967296, CAST(0 AS BIGINT)) - 4294967296 ELSE list_reduce(
         flatten(list_transform(string_split(shop_id, ''), lambda c:
           CASE WHEN unicode(c) > 65535
                THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]
                ELSE [unicode(c)] END)),
         lambda h, u: (h * 31 + u) % 4294967296, CAST(0 AS BIGINT)) END AS INTEGER) END AS java_hash FROM shops),
shards AS (SELECT shop_id, CAST(abs(java_hash % 64) AS INTEGER) AS expected_shard FROM h),
live AS (SELECT id, shop_id, out_biz_id FROM user_cards WHERE is_deleted = 0 AND shop_id IS NOT NULL),
named AS (
  SELECT out_biz_id AS trade_id, shop_id FROM live
  UNION
  SELECT d.out_biz_id, c.shop_id
  FROM live c JOIN card_serials s ON s.card_id = c.id JOIN fund_details d ON d.card_fund_serial_id = s.id AND d.is_deleted = 0
),
held AS (SELECT trade_id, list_sort(list_distinct(list(shard))) AS found FROM shop_trades GROUP BY trade_id)
SELECT n.trade_id, n.shop_id, s.expected_shard, coalesce(h.found, []) AS found_shards
FROM named n JOIN shards s ON s.shop_id = n.shop_id LEFT JOIN held h ON h.trade_id = n.trade_id
WHERE n.trade_id IS NOT NULL AND NOT list_contains(coalesce(h.found, []), s.expected_shard)
