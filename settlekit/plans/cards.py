"""Prepaid-card audit: was a pre-released card spent in the trade that bought it?

A pre-released card is issued by a shop trade (``out_biz_id``) before the
buyer has paid in full.  Each fund movement of such a card must be spent in
a trade with the same parent as the issuing trade.  Trades live in 64 shards
chosen by the JVM string hash of the shop id; both trades are looked up in
the card's shop's shard only.

Verdicts, first that holds (``code``, ``reason``):

1. direction NULL or not an integer → 500 ``bad_input``
2. direction not 0 (not a spend) → 200 ``not_card_payment``
3. no undeleted, pre-released card with this id → 200 ``not_pre_released``
4. the card's issuing trade is not in its shard → 500 ``issue_trade_missing``
5. the issuing trade lacks tag 118 → 500 ``issue_tag_missing``
6. no undeleted fund detail for the serial → 500 ``detail_missing``
7. the detail's trade is not in the same shard → 500 ``use_trade_missing``
8. both trades share ``parent_trade_id`` (two NULLs are equal) → 200 ``same_trade``
9. otherwise → 500 ``different_trade``

Every lookup keeps the row with the least ``seq``.  The per-record rule of a
service becomes four keyed left joins over the whole serial table; each
lookup table is first reduced to one row per key with a grouped ``min``
that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.java_hash import java_string_hash, shard_of
from settlekit.functions.text import has_int_element
from settlekit.operators.dedup import keep_earliest
from settlekit.operators.lookups import lookup
from settlekit.operators.projection import filter_equals

ISSUE_TAG = 118
SHARDS = 64

AUDIT_COLUMNS = ["serial_id", "code", "reason", "card_shard", "issue_trade_id",
                 "use_trade_id", "issue_parent_trade_id", "use_parent_trade_id"]


def active_cards(cards: DataFrame) -> DataFrame:
    """Undeleted pre-released cards, first row (least seq) per card id."""
    live = filter_equals(cards, is_deleted=0, is_pre_released=1)
    return keep_earliest(live.select("id", "seq", "out_biz_id", "shop_id"), ["id"], ["seq"])


def first_details(details: DataFrame) -> DataFrame:
    """First undeleted fund detail (least seq) of each card serial."""
    live = filter_equals(details, is_deleted=0)
    return keep_earliest(live, ["card_fund_serial_id"], ["seq"])


def first_trades(trades: DataFrame) -> DataFrame:
    """One trade row per (shard, trade_id), the least seq."""
    return keep_earliest(trades.select("shard", "trade_id", "seq", "parent_trade_id", "tags"),
                         ["shard", "trade_id"], ["seq"])


def tagged_trades(trades: DataFrame, tag: int = ISSUE_TAG) -> DataFrame:
    """Trades per shard and how many carry the tag in their comma list."""
    return (trades.groupBy("shard")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.sum(F.when(has_int_element("tags", tag), 1).otherwise(0)).cast("bigint")
                 .alias("n_tagged")))


def shop_shards(cards: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each distinct shop id with its JVM string hash and shard."""
    shops = cards.select("shop_id").where(F.col("shop_id").isNotNull()).distinct()
    return shops.select("shop_id", java_string_hash("shop_id").alias("java_hash"),
                        shard_of("shop_id", shards).alias("shard"))


def reduce_lookups(cards: DataFrame, trades: DataFrame,
                   details: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three lookup tables reduced to one row per key, as the audit uses them."""
    return active_cards(cards), first_trades(trades), first_details(details)


def audit_card_payments(serials: DataFrame, cards: DataFrame, trades: DataFrame,
                        details: DataFrame, tag: int = ISSUE_TAG, *,
                        reduced: bool = False) -> DataFrame:
    """One verdict per card serial, with the evidence of the lookups reached.

    With ``reduced`` the lookup tables are already the output of
    :func:`reduce_lookups` (for example written once for a streaming run).
    """
    if not reduced:
        cards, trades, details = reduce_lookups(cards, trades, details)
    trade_rows = trades
    s = serials.select(F.col("id").alias("serial_id"), "card_id",
                       F.trim(F.col("serial_direction")).try_cast("int").alias("direction"))
    s = lookup(s, cards, ["card_id"], ["id"], "c_", ["out_biz_id", "shop_id"])
    s = s.withColumn("card_shard", F.when(F.col("c_found"), shard_of("c_shop_id", SHARDS)))
    s = lookup(s, trade_rows, ["card_shard", "c_out_biz_id"], ["shard", "trade_id"], "i_",
               ["trade_id", "parent_trade_id", "tags"])
    s = lookup(s, details, ["serial_id"], ["card_fund_serial_id"], "d_",
               ["out_biz_id"])
    s = lookup(s, trade_rows, ["card_shard", "d_out_biz_id"], ["shard", "trade_id"], "u_",
               ["trade_id", "parent_trade_id"])
    tagged = has_int_element(F.col("i_tags"), tag)
    stage = (F.when(F.col("direction").isNull(), F.lit(1))
             .when(F.col("direction") != 0, F.lit(2))
             .when(~F.col("c_found"), F.lit(3))
             .when(~F.col("i_found"), F.lit(4))
             .when(~tagged, F.lit(5))
             .when(~F.col("d_found"), F.lit(6))
             .when(~F.col("u_found"), F.lit(7))
             .when(F.col("i_parent_trade_id").eqNullSafe(F.col("u_parent_trade_id")), F.lit(8))
             .otherwise(F.lit(9)))
    verdicts = {1: (500, "bad_input"), 2: (200, "not_card_payment"),
                3: (200, "not_pre_released"), 4: (500, "issue_trade_missing"),
                5: (500, "issue_tag_missing"), 6: (500, "detail_missing"),
                7: (500, "use_trade_missing"), 8: (200, "same_trade"),
                9: (500, "different_trade")}
    code = F.lit(None).cast("int")
    reason = F.lit(None).cast("string")
    for k, (c, r) in verdicts.items():
        code = F.when(F.col("stage") == k, F.lit(c)).otherwise(code)
        reason = F.when(F.col("stage") == k, F.lit(r)).otherwise(reason)
    staged = s.withColumn("stage", stage)
    # Evidence only from lookups the rule actually reached.
    card_seen = F.col("stage") >= 4
    issue_seen = F.col("stage") >= 5
    use_seen = F.col("stage") >= 8
    return staged.select(
        "serial_id", code.alias("code"), reason.alias("reason"),
        F.when(card_seen, F.col("card_shard")).alias("card_shard"),
        F.when(issue_seen, F.col("i_trade_id")).alias("issue_trade_id"),
        F.when(use_seen, F.col("u_trade_id")).alias("use_trade_id"),
        F.when(issue_seen, F.col("i_parent_trade_id")).alias("issue_parent_trade_id"),
        F.when(use_seen, F.col("u_parent_trade_id")).alias("use_parent_trade_id"))


def outcome_counts(audit: DataFrame) -> DataFrame:
    """Number of serials per verdict code and reason."""
    return audit.groupBy("code", "reason").agg(F.count(F.lit(1)).alias("n"))


def misplaced_trades(cards: DataFrame, serials: DataFrame, details: DataFrame, trades: DataFrame) -> DataFrame:
    """Trades that cards name but that are not stored in their shop's shard.

    A card names the trade that issued it and every trade it was used for.
    ``found_shards`` lists the shards that do hold the trade, none when it is lost.
    """
    live = filter_equals(cards, is_deleted=0).where(F.col("shop_id").isNotNull()).select(
        F.col("id").alias("card_id"), "shop_id", F.col("out_biz_id").alias("trade_id"))
    shops = live.select("card_id", "shop_id").distinct()
    spent = (filter_equals(details, is_deleted=0).select(F.col("card_fund_serial_id").alias("id"), F.col("out_biz_id").alias("trade_id"))
             .join(serials.select("id", "card_id"), "id").select("card_id", "trade_id").distinct().join(shops, "card_id"))
    named = (live.select("trade_id", "shop_id").unionByName(spent.select("trade_id", "shop_id"))
             .where(F.col("trade_id").isNotNull()).distinct())
    holders = trades.groupBy("trade_id").agg(F.array_sort(F.collect_set(F.col("shard").cast("int"))).alias("shards"))
    found = lookup(named, holders, ["trade_id"], ["trade_id"], "t_", ["shards"])
    return found.select("trade_id", "shop_id", shard_of("shop_id", SHARDS).alias("expected_shard"),
                        F.coalesce("t_shards", F.array().cast("array<int>")).alias("found_shards")).where(
        ~F.array_contains("found_shards", F.col("expected_shard")))
