"""Reconciliation verdicts and check records on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from settlekit.plans import reconcile as rc

STAGED = "id long, data_source_id long, execute_date long, match_key_value string, data string, checked boolean"
LEDGER = "third_serial string, channel_actual_amount long, pay_num string, seq long"


def _inputs(spark):
    # Made-up statement and ledger rows, including deliberately broken payloads.
    staged = spark.createDataFrame([
        (1, 3101, 20240301, "k1", '{bad', False),                      # bad_payload
        (2, 3101, 20240301, "k2", '{}', False),                        # amount_missing
        (3, 3101, 20240301, "k3", '{"amount": "12.30"}', False),       # ledger_missing
        (4, 3101, 20240301, "k4", '{"amount": 12.3}', False),          # ledger_amount_missing
        (5, 3101, 20240301, "k5", '{"amount": "12.31"}', False),       # mismatch (ledger 1230)
        (6, 3101, 20240302, "k6", '{"amount": "12.30"}', False),       # matched, later ledger row wins
        (7, 3101, 20240302, "k7", '{"amount": "1.005"}', False),       # 1.005 vs 101 cents
        (8, 3101, 20240302, "k8", '{"amount": "-1.00"}', False),       # sign kept
        (9, 3101, 20240302, None, '{"amount": "1"}', False),           # NULL key
        (10, 3101, 20240302, "k6", '{"amount": 12.3}', False),         # duplicate statement key
        (11, 3101, 20240302, "k1", '{"amount": ""}', False),           # '' is missing
        (12, 3101, 20240302, "k1", '{"amount": "n/a"}', False),        # non-numeric
        (13, 3101, 20240302, "k6", '{"amount": "12.30"}', True),       # already checked
        (14, 3102, 20240302, "k6", '{"amount": "12.30"}', False),      # other source
        (15, 3101, 20240302, "k3", '{"other": 1}', False),             # amount absent and no ledger
    ], STAGED)
    ledger = spark.createDataFrame([
        ("k1", 100, "P1", 1), ("k4", None, "P4", 2), ("k5", 1230, "P5", 3),
        ("k6", 999, "P6-old", 4), ("k6", 1230, "P6", 5), ("k7", 101, "P7", 6),
        ("k8", 100, "P8", 7), ("only", 5, "P9", 8),
    ], LEDGER)
    return staged, ledger


def test_each_unchecked_row_gets_one_verdict(spark):
    staged, ledger = _inputs(spark)
    got = {r.id: r for r in rc.reconcile_payments(staged, ledger).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 15]
    reasons = {i: r.reason for i, r in got.items()}
    assert reasons == {1: "bad_payload", 2: "amount_missing", 3: "ledger_missing",
                       4: "ledger_amount_missing", 5: "amount_mismatch", 6: "matched",
                       7: "amount_mismatch", 8: "amount_mismatch", 9: "ledger_missing",
                       10: "matched", 11: "amount_missing", 12: "bad_payload",
                       15: "amount_missing"}
    assert got[6].order_no == "P6" and got[6].ledger_amount == Decimal("12.3")
    assert got[6].result == 1 and got[5].result == 0
    assert got[4].ledger_amount is None and got[4].order_no == "P4"
    assert got[3].ledger_amount is None and got[3].order_no is None
    assert got[7].amount == Decimal("1.005")


def test_execute_date_filter(spark):
    staged, ledger = _inputs(spark)
    ids = {r.id for r in rc.reconcile_payments(staged, ledger, 20240301).collect()}
    assert ids == {1, 2, 3, 4, 5}


def test_check_records(spark):
    staged, ledger = _inputs(spark)
    details = rc.verdict_details(staged, ledger, rc.PAYMENTS)
    run = dt.datetime(2024, 3, 15, 1, 2, 3)
    recs = rc.check_records(details, rc.PAYMENTS, 77, run).collect()
    assert len(recs) == 13
    by_error = {r.error for r in recs}
    assert {"三方渠道金额为空", "我方数据为空", "金额不等", None} <= by_error
    assert all(r.error is not None for r in recs if r.result == 0)
    for r in recs:
        assert r.checking_id == 77 and r.create_time == run and r.edit_time == run
        assert r.data_source_id == 3101 and r.target_data_source_id == 3101
        assert r.is_fixed is False and r.is_deleted == 0
    matched = [r for r in recs if r.result == 1]
    target = json.loads(matched[0].target_data_source_data, parse_float=Decimal)
    assert target == [{"amount": Decimal("12.3"), "third_serial": "k6", "orderNo": "P6"}]
    empty = [r for r in recs if r.data_source_data == "[{}]"]
    assert len(empty) == 2  # '{bad' is not an object; '{}' is an empty one
    missing = [r for r in recs if r.target_data_source_data == "[{}]"]
    assert len(missing) == 4  # ids 3, 9, 15 have no ledger row; id 1 has one


def test_ledger_side_reports(spark):
    staged, ledger = _inputs(spark)
    only = {r.third_serial for r in rc.ledger_only_rows(staged, ledger, rc.PAYMENTS).collect()}
    assert only == {"only"}
    named = rc.ledger_rows_for_statement(staged, ledger, rc.PAYMENTS).collect()
    assert sorted(r.seq for r in named) == [1, 2, 3, 4, 5, 6, 7]
    dups = rc.duplicate_ledger_keys(ledger, rc.PAYMENTS).collect()
    assert [(r.third_serial, r.n_rows, r.n_amounts, r.latest_amount, r.amounts) for r in dups] == [
        ("k6", 2, 2, 1230, [999, 1230])]


def test_outcome_ids_and_pages(spark):
    staged, ledger = _inputs(spark)
    verdicts = rc.reconcile_payments(staged, ledger)
    ids = {(r.execute_date): (r.success_ids, r.error_ids) for r in rc.outcome_ids(verdicts).collect()}
    assert ids[20240301] == ([], [1, 2, 3, 4, 5])
    assert ids[20240302] == ([6, 10], [7, 8, 9, 11, 12, 15])
    pages = rc.outcome_id_pages(verdicts, page_size=2).collect()
    assert max(len(p.ids) for p in pages) <= 2
    assert sorted(i for p in pages for i in p.ids) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 15]


def test_page_and_preview(spark):
    staged, _ = _inputs(spark)
    assert [r.id for r in rc.staged_page(staged, 1, 4).collect()] == [5, 6, 7, 8]
    assert rc.staged_page(staged, 9, 4).collect() == []
    assert [r.id for r in rc.staged_preview(staged, 3).collect()] == [1, 2, 3]


def test_common_ledger_shape(spark):
    _, ledger = _inputs(spark)
    refunds = ledger.selectExpr("third_serial AS refund_sub_no", "channel_actual_amount AS refund_amount",
                                "pay_num AS refund_channel_settle_no", "seq")
    for frame, spec in ((ledger, rc.PAYMENTS), (refunds, rc.REFUNDS)):
        shaped = rc.common_ledger(frame, spec)
        assert shaped.columns == ["match_key", "cents", "order_no", "load_order"]
        assert shaped.count() == 8


def test_checking_run_appends_records_and_returns_ids(spark, scratch):
    import os

    staged, ledger = _inputs(spark)
    records = os.path.join(scratch, "records")
    run = dt.datetime(2024, 3, 15, 2, 0, 0)
    ids = rc.checking_run(staged, ledger, rc.PAYMENTS, 9, run, records, os.path.join(scratch, "w1"))
    got = {r.execute_date: (r.success_ids, r.error_ids) for r in ids.collect()}
    assert got[20240302][0] == [6, 10]
    rc.checking_run(staged, ledger, rc.PAYMENTS, 10, run, records, os.path.join(scratch, "w2"))
    stored = spark.read.parquet(records)
    assert stored.count() == 26
    assert {r.checking_id for r in stored.select("checking_id").distinct().collect()} == {9, 10}
