-- Trades per shard and how many carry tag 118.
SELECT shard, count(*) AS n_trades,
       CAST(sum(CASE WHEN list_bool_or(list_transform(string_split(coalesce(tags, ''), ','),
                                                      lambda x: coalesce(TRY_CAST(trim(x) AS INTEGER) = 118, false)))
                     THEN 1 ELSE 0 END) AS BIGINT) AS n_tagged
FROM shop_trades GROUP BY shard
