"""Reports that follow payments and pods across several tables, against plain versions of them."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from settlekit import sinks
from settlekit.jobs import fleet, reconcile, statements
from settlekit.operators.aggregates import lower_median
from settlekit.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_settlement import _number

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_verdict_changes_equal_two_whole_runs(spark, folder):
    tables = os.path.join(data_dir(), folder)
    staged = read_table(spark, tables, "check_staged")
    for seen in (None, 40):
        expected = Counter()
        for name, spec in (("pay_ledger", reconcile.plan.PAYMENTS), ("refund_ledger", reconcile.plan.REFUNDS)):
            ledger = read_table(spark, tables, name)
            upto = sorted(r.seq for r in ledger.select("seq").collect())[(ledger.count() - 1) // 2] if seen is None else seen
            old = {str(tuple(r)[:4]): r for r in reconcile.plan.reconcile(staged, ledger.where(ledger.seq <= upto), spec).collect()}
            for r in reconcile.plan.reconcile(staged, ledger, spec).collect():
                o = old[str(tuple(r)[:4])]
                if o.reason != r.reason:
                    expected[r.id, r.data_source_id, r.execute_date, r.match_key_value, o.reason, r.reason, o.ledger_amount, r.ledger_amount] += 1
        found = reconcile.verdict_changes(spark, tables, seen, seen)
        assert Counter(map(tuple, found.collect())) == expected and expected
    last = 10**9
    assert reconcile.verdict_changes(spark, tables, last, last).count() == 0


@pytest.mark.parametrize("values, middle", [([], None), ([5], 5), ([9, -3], -3), ([4, 4, 4, 1], 4), (list(range(-7000, 90_000, 7)), 41496), ([0, 1 << 60, 3], 3)])
def test_lower_median(spark, values, middle):
    assert lower_median(spark.createDataFrame([(v,) for v in [*values, None]], "v long"), "v") == middle


@FOLDERS
def test_payment_trace(spark, folder):
    tables = os.path.join(data_dir(), folder)
    orders = defaultdict(lambda: [None, 0, 0, 0, None])
    for r in read_table(spark, tables, "gateway_messages").where("kind = 'request'").collect():
        try:
            order = json.loads(r.body, parse_int=str, parse_float=str).get("orderNo")
        except ValueError:
            order = None
        if order is not None:
            own = orders[order]
            own[0], own[1] = min(own[0] or r.logged_at, r.logged_at), own[1] + 1
    booked = {r.third_serial for r in read_table(spark, tables, "pay_ledger").collect()}
    unreadable = {r.path for r in statements.unreadable_statement_files(spark, tables).collect()}
    for r in statements.statement_csv_rows(spark, tables).collect():
        c = [*r.cells, *[None] * 6]
        if r.path not in unreadable and c[3:5] == ["支付", "成功"] and c[2] is not None:
            own, amount = orders[c[2]], _number(c[5])
            own[2], own[3] = own[2] + 1, own[3] + (c[1] in booked)
            if amount is not None:
                own[4] = amount + (own[4] or 0)
    state = lambda o: "not_requested" if not o[1] else "not_paid" if not o[2] else "not_booked" if o[3] < o[2] else "complete"
    got = {r.order_no: list(r)[1:] for r in statements.payment_trace(spark, tables).collect()}
    assert got == {order: [*own, state(own)] for order, own in orders.items()} and got


@FOLDERS
def test_closed_days_are_published_together(spark, scratch, folder):
    tables = os.path.join(data_dir(), folder)
    files = read_table(spark, tables, "statement_files")
    verdicts = statements.settle_landed_payments(spark, tables).collect()
    unreadable = statements.unreadable_statement_files(spark, tables).collect()
    day = max(r.statement_date for r in files.where("format = 'csv'").collect())
    expected = {}
    for m in {r.merchant_id for r in files.collect()}:
        own = [v for v in verdicts if v.merchant_id == m]
        good = [v for v in own if v.reason == "matched"]
        n, bad = (sum(r.merchant_id == m and r.statement_date == day for r in rows) for rows in (files.collect(), unreadable))
        total = lambda rows: sum((v.amount for v in rows if v.amount is not None), Decimal(0)) if any(v.amount is not None for v in rows) else None
        expected[m] = (n, bad, len(own), len(good), total(own), total(good), n > 0 and not bad and len(good) == len(own))
    for _ in range(2):  # closing a day again gives the same
        report = statements.settlement_day_close(spark, tables, target=scratch)
        assert {r.merchant_id: tuple(r)[1:] for r in report.collect()} == expected
    place = os.path.join(scratch, f"day={day}")
    assert sinks.read_published(spark, place, "verdicts").count() == len(verdicts)
    with pytest.raises(ZeroDivisionError):
        sinks.publish(spark, place, {"verdicts": lambda _: spark.range(3), "report": lambda _: 1 / 0})
    assert sinks.read_published(spark, place, "verdicts").count() == len(verdicts)  # half a run is never seen
    assert sinks.read_published(spark, os.path.join(scratch, "none"), "verdicts") is None


@FOLDERS
@pytest.mark.parametrize("app", [None, "pick"])
def test_pod_network_report(spark, folder, app):
    tables = os.path.join(data_dir(), folder)
    lines = read_table(spark, tables, "socket_lines").collect()
    unexpected = Counter(r.pod for r in fleet.connection_classes(spark, tables).collect() if r.action == "unclassified")
    pods = {r.pod for r in lines if len(r.pod) >= 38}
    app = app and sorted(p.split("-k8s")[0] for p in pods)[0]
    expected = {}
    for pod in pods:
        ports, last = [], {}
        for r in sorted((r for r in lines if r.pod == pod), key=lambda r: r.line_no):
            f = [*re.split(r"\s+", r.line.strip()), *[""] * 8]
            if "java" not in f[6]:
                continue
            if f[5] == "LISTEN" and re.fullmatch(r"0\.0\.0\.0:[0-9]+", f[3]):
                ports.append(int(f[3].split(":")[1]))
            if re.search(r":(3306|9876|40911|30909|30911|9092)$", f[4]):
                last[f[4]] = f[5]
        sick = sorted(f"{remote}={state}" for remote, state in last.items() if state != "ESTABLISHED")
        expected[pod] = (pod.split("-k8s")[0], sorted(ports), len(last) - len(sick), sick, unexpected[pod])
    got = {r.pod: tuple(r)[1:] for r in fleet.pod_network_report(spark, tables, app).collect()}
    assert got == {pod: own for pod, own in expected.items() if app in (None, own[0])} and got
