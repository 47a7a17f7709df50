"""Card-audit verdicts: every outcome on hand-built rows."""

from __future__ import annotations

from settlekit.plans import cards

SERIALS = "id long, card_id string, serial_direction string"
CARDS = "id string, is_deleted int, is_pre_released int, out_biz_id string, shop_id string, seq long"
TRADES = "trade_id string, parent_trade_id string, tags string, shard int, seq long"
DETAILS = "card_fund_serial_id long, is_deleted int, out_biz_id string, seq long"

# shop-1 routes to shard 38, shop-42 to shard 53.


def test_every_outcome(spark):
    # Made-up cards, trades and fund movements arranged to reach every verdict.
    serials = spark.createDataFrame([
        (1, "c1", "x"), (2, "c1", "1"), (3, "gone", "0"), (4, "c_missing_issue", "0"),
        (5, "c_untagged", "0"), (6, "c1", " 0"), (7, "c1", "0"), (8, "c1", "0"),
        (9, "c1", "0"), (10, "c_null_parent", "0"), (11, "c1", None), (12, "c_deleted", "0"),
    ], SERIALS)
    user_cards = spark.createDataFrame([
        ("c1", 0, 1, "T-issue", "shop-1", 1),
        ("c1", 0, 1, "T-other", "shop-1", 2),          # later row is ignored
        ("c_missing_issue", 0, 1, "T-nowhere", "shop-1", 3),
        ("c_untagged", 0, 1, "T-untagged", "shop-1", 4),
        ("c_null_parent", 0, 1, "T-np-issue", "shop-42", 5),
        ("c_deleted", 1, 1, "T-issue", "shop-1", 6),
    ], CARDS)
    trades = spark.createDataFrame([
        ("T-issue", "P1", "5, 118", 38, 1),
        ("T-untagged", "P1", "1118", 38, 2),
        ("T-use-same", "P1", None, 38, 3),
        ("T-use-diff", "P2", "118", 38, 4),
        ("T-elsewhere", "P1", "118", 12, 5),             # wrong shard for shop-1
        ("T-np-issue", None, "a,118", 53, 6),
        ("T-np-use", None, None, 53, 7),
    ], TRADES)
    details = spark.createDataFrame([
        (7, 0, "T-use-diff", 1),
        (8, 0, "T-use-same", 1), (8, 0, "T-use-diff", 2),  # first detail wins
        (9, 0, "T-elsewhere", 1),
        (10, 0, "T-np-use", 1),
        (6, 1, "T-use-same", 1),                            # deleted detail
    ], DETAILS)
    got = {r.serial_id: r for r in cards.audit_card_payments(serials, user_cards, trades, details).collect()}
    verdicts = {k: (r.code, r.reason) for k, r in got.items()}
    assert verdicts == {
        1: (500, "bad_input"), 2: (200, "not_card_payment"), 3: (200, "not_pre_released"),
        4: (500, "issue_trade_missing"), 5: (500, "issue_tag_missing"), 6: (500, "detail_missing"),
        7: (500, "different_trade"), 8: (200, "same_trade"), 9: (500, "use_trade_missing"),
        10: (200, "same_trade"), 11: (500, "bad_input"), 12: (200, "not_pre_released")}
    assert got[7].card_shard == 38 and got[7].issue_trade_id == "T-issue"
    assert (got[7].use_trade_id, got[7].issue_parent_trade_id, got[7].use_parent_trade_id) == (
        "T-use-diff", "P1", "P2")
    assert got[9].issue_trade_id == "T-issue" and got[9].use_trade_id is None
    assert got[4].card_shard == 38 and got[4].issue_trade_id is None
    assert got[2].card_shard is None and got[3].card_shard is None
    assert got[10].card_shard == 53


def test_tagged_trades_and_shards(spark):
    trades = spark.createDataFrame([
        ("a", None, "118", 1, 1), ("b", None, "5, 118", 1, 2), ("c", None, "1118", 1, 3),
        ("d", None, "a,118", 2, 4), ("e", None, "", 2, 5), ("f", None, None, 2, 6)], TRADES)
    got = {r.shard: (r.n_trades, r.n_tagged) for r in cards.tagged_trades(trades).collect()}
    assert got == {1: (3, 2), 2: (3, 1)}
    user_cards = spark.createDataFrame([
        ("c", 0, 1, "t", "shop-1", 1), ("d", 0, 1, "t", "shop-1", 2), ("e", 0, 1, "t", None, 3)],
        CARDS)
    assert [(r.shop_id, r.java_hash, r.shard) for r in cards.shop_shards(user_cards).collect()] == [
        ("shop-1", -903152870, 38)]
