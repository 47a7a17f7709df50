"""Streaming jobs keep progress: a restart neither loses nor repeats rows."""

from __future__ import annotations

import os

from settlekit.plans import cards, reconcile
from settlekit.streaming import jobs as stream

STAGED = "id long, data_source_id long, execute_date long, match_key_value string, data string, checked boolean"


def _run(rows, target):
    q = stream.start(rows, target)
    q.awaitTermination()
    assert q.exception() is None


def test_reconcile_stream_restart(spark, scratch):
    landing = os.path.join(scratch, "staged")
    ledger = spark.createDataFrame([("k1", 100, "P1", 1), ("k2", 250, "P2", 2)],
                                   "third_serial string, channel_actual_amount long, pay_num string, seq long")
    first = spark.createDataFrame([(1, 3101, 20240301, "k1", '{"amount": "1.00"}', False),
                                   (2, 3101, 20240301, "k2", '{"amount": "2.49"}', False)], STAGED)
    first.coalesce(1).write.mode("append").parquet(landing)
    target = stream.StreamTarget.under(os.path.join(scratch, "out"))

    def rows():
        return stream.reconcile_stream(stream.stream_table(spark, landing), ledger, reconcile.PAYMENTS)

    _run(rows(), target)
    second = spark.createDataFrame([(3, 3101, 20240302, "k3", '{"amount": "1"}', False),
                                    (4, 3101, 20240302, "k1", '{"amount": "1.00"}', True)], STAGED)
    second.coalesce(1).write.mode("append").parquet(landing)
    _run(rows(), target)      # restart from the same checkpoint
    _run(rows(), target)      # nothing new: nothing appended
    got = sorted((r.id, r.reason) for r in stream.read_sink(spark, rows(), target).collect())
    assert got == [(1, "matched"), (2, "amount_mismatch"), (3, "ledger_missing")]


def test_card_stream_drops_a_serial_delivered_again(spark, scratch):
    landing = os.path.join(scratch, "serials")
    schema = "id long, card_id string, serial_direction string"
    def empty(s):
        return spark.createDataFrame([], s)

    user_cards = empty("id string, is_deleted int, is_pre_released int, out_biz_id string, shop_id string, seq long")
    trades = empty("trade_id string, parent_trade_id string, tags string, shard int, seq long")
    details = empty("card_fund_serial_id long, is_deleted int, out_biz_id string, seq long")
    target = stream.StreamTarget.under(os.path.join(scratch, "out"))

    def run():
        serials = stream.stream_table(spark, landing)
        stream.start_card_audit(serials, user_cards, trades, details, target).awaitTermination()

    spark.createDataFrame([(1, "c", "1"), (2, "c", "0")], schema).coalesce(1).write.parquet(landing)
    run()
    spark.createDataFrame([(2, "c", "0"), (3, "c", "x")], schema).coalesce(1).write.mode("append").parquet(landing)
    run()
    run()      # nothing new
    got = sorted((r.serial_id, r.reason) for r in stream.read_card_audit(spark, target).collect())
    assert got == [(1, "not_card_payment"), (2, "not_pre_released"), (3, "bad_input")]
    batch = cards.audit_card_payments(spark.read.parquet(landing).dropDuplicates(["id"]),
                                      user_cards, trades, details)
    assert sorted((r.serial_id, r.reason) for r in batch.collect()) == got


def test_registered_streams_resume_in_a_stable_target(spark, sf001, scratch):
    from settlekit.jobs import streams

    for job in (streams.card_audit_stream, streams.gateway_replies_stream):
        target = os.path.join(scratch, job.__name__)
        first = sorted(map(str, job(spark, sf001, target=target).collect()))
        assert sorted(map(str, job(spark, sf001, target=target).collect())) == first and first
