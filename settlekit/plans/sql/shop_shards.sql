-- JVM String.hashCode of each shop id and its shard abs(h % 64).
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
         lambda h, u: (h * 31 + u) % 4294967296, CAST(0 AS BIGINT)) END AS INTEGER) END AS java_hash FROM shops)
SELECT shop_id, java_hash, CAST(abs(java_hash % 64) AS INTEGER) AS shard FROM h
