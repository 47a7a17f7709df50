"""Totals and verdicts straight from landed statement files, by brute force."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pytest

from settlekit import sinks
from settlekit.jobs import gateway, orders, statements
from settlekit.plans import gateway as gateway_plan
from settlekit.sources.tables import read_table
from tests.conftest import data_dir


def _number(text):
    try:
        return Decimal(text) if text is not None else None
    except InvalidOperation:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statement_totals(spark, folder):
    tables = os.path.join(data_dir(), folder)
    files = read_table(spark, tables, "statement_files")
    days = {(r.path, r.merchant_id): r.statement_date for r in files.collect()}
    expected = defaultdict(lambda: [0, None, None])

    def add(key, *numbers):
        expected[key][0] += 1
        for i, n in enumerate(map(_number, numbers), 1):
            if n is not None:
                expected[key][i] = n + (expected[key][i] or 0)

    from settlekit.plans.statements import workbook_member_rows
    from settlekit.sources.statements import statement_csv_rows
    for r in workbook_member_rows(files).collect():
        c = [*r.cells, *[None] * 16]
        if r.position > 1 and c[0] not in ("终端号", "合计"):
            add((r.merchant_id, days[r.path, r.merchant_id], "zip", c[4], None), c[6], c[7])
    for r in statement_csv_rows(files).collect():
        c = [*r.cells, *[None] * 16]
        add((r.merchant_id, days[r.path, r.merchant_id], "csv", c[3], c[4]), c[5], c[7])
    got = {tuple(r)[:5]: list(r)[5:] for r in statements.statement_totals(spark, tables).collect()}
    assert got == dict(expected) and got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_settled_payments(spark, scratch, folder):
    tables, target = os.path.join(data_dir(), folder), os.path.join(scratch, "settled")
    ledger = {}
    for r in sorted(read_table(spark, tables, "pay_ledger").collect(), key=lambda r: r.seq):
        ledger[r.third_serial] = r
    expected = []
    for r in statements.statement_window(spark, tables).collect():
        c = [*r.cells, *[None] * 8]
        if c[3] != "支付" or c[4] != "成功":
            continue
        amount, row = _number(c[5]), ledger.get(c[1]) if c[1] is not None else None
        owed = None if row is None or row.channel_actual_amount is None else Decimal(row.channel_actual_amount) / 100
        reason = ("amount_missing" if c[5] is None else "bad_payload" if amount is None
                  else "ledger_missing" if row is None else "ledger_amount_missing" if owed is None
                  else "matched" if amount == owed else "amount_mismatch")
        expected.append((r.path, r.row_no, c[1], amount, owed, row and row.pay_num, reason))
    got = statements.settle_landed_payments(spark, tables, target=target)
    key = lambda t: tuple(map(str, t[:2]))
    assert sorted((tuple(r)[1:] for r in got.collect()), key=key) == sorted(expected, key=key)
    assert sinks.read_published(spark, target, "check_records").count() == len(expected)
    assert "reason" in sinks.read_published(spark, target, "unreadable_files").columns


def test_gateway_waits_cross_midnight_and_ignore_early_replies(spark):
    good = "<xml><return_code>SUCCESS</return_code><result_code>SUCCESS</result_code></xml>"
    bad = "<xml><return_code>FAIL</return_code></xml>"
    rows = [(1, "a", "request", "2024-03-01 23:59:59.5", '{"mchId": "m"}'),
            (2, "a", "reply", "2024-03-01 23:00:00", good),          # before the request
            (3, "a", "reply", "2024-03-02 00:00:00.7009", bad),
            (4, "a", "reply", "2024-03-04 00:00:00", good),
            (5, "b", "request", "2024-03-01 10:00:00", '{"mchId": "m"}'),
            (6, "b", "reply", "2024-03-01 10:00:00", bad),           # at the same time
            (7, None, "request", "2024-03-01 10:00:00", "not JSON"),
            (8, None, "reply", "2024-03-01 10:00:01", good)]
    messages = spark.createDataFrame(rows, "msg_id long, corr_id string, kind string, logged_at string, body string")
    messages = messages.withColumn("logged_at", messages.logged_at.cast("timestamp_ntz"))
    got = {r.mch_id: tuple(r)[2:] for r in gateway_plan.daily_health(messages).collect()}
    assert got == {"m": (2, 2, 1, 0, 1200), None: (1, 0, 0, None, None)}
    assert gateway.gateway_daily_health.__doc__ and orders.sku_daily_sales.__doc__
