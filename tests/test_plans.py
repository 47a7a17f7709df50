"""Physical plans: pushdown, pruning, no cartesian products, Python only where needed."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from settlekit.jobs import cards, gateway, orders, reconcile, statements
from settlekit.sources.tables import read_daily_table, read_table, scan_partition
from tests.conftest import data_dir

JVM_ONLY = [orders, reconcile, cards, gateway]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _tables():
    return os.path.join(data_dir(), "sf0.001")


def _jobs(modules):
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                yield f"{module.__name__}.{name}", fn


@pytest.mark.parametrize("name,fn", list(_jobs(JVM_ONLY + [statements])))
def test_no_cartesian_product(spark, name, fn):
    plan = plan_of(fn(spark, _tables()))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


@pytest.mark.parametrize("name,fn", list(_jobs(JVM_ONLY)))
def test_jvm_only_reports_run_no_python(spark, name, fn):
    plan = plan_of(fn(spark, _tables()))
    for marker in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, name


def test_day_filter_reaches_the_scan(spark):
    plan = plan_of(orders.day_partition_scan(spark, _tables(), "20240305"))
    assert "PushedFilters: [IsNotNull(dayid), EqualTo(dayid,20240305)]" in plan


def test_day_filter_prunes_partitions(spark, scratch):
    raw = read_table(spark, _tables(), "wms_documents")
    raw.write.partitionBy("dayid").parquet(os.path.join(scratch, "raw"))
    daily = read_daily_table(spark, os.path.join(scratch, "raw"))
    plan = plan_of(scan_partition(daily, "20240305"))
    assert "PartitionFilters: [isnotnull(dayid" in plan and "(dayid#" in plan
    assert scan_partition(daily, "20240305").count() == raw.where("dayid = '20240305'").count()


def test_unchecked_filter_reaches_the_scan(spark):
    plan = plan_of(reconcile.reconcile_payments(spark, _tables()))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(data_source_id,3101)" in p and "EqualTo(checked," in p for p in pushed)


# Reports about what follows what, with the first two columns of each of their windows: one order's versions
# within one sorted block, and its blocks; one message id on one day, its days, and the counts per waiting time of a merchant's or warehouse's day.
IN_SEQUENCE = {"warehouse_dispatch_times": {("wms_name", "day")},
               "order_status_history": {("block", "key"), ("key", "block")},
               "gateway_daily_health": {("corr_id", "day"), ("day", "mch_id")}}


@pytest.mark.parametrize("name,fn", list(_jobs(JVM_ONLY + [statements])))
def test_no_window_gathers_a_group(spark, name, fn):
    plan = plan_of(fn(spark, _tables()))
    if keys := IN_SEQUENCE.get(name.rsplit(".", 1)[-1]):
        assert set(re.findall(r"windowspecdefinition\((\w+)#\d+L?, (\w+)#", plan)) <= keys, name
        return
    assert "Window " not in plan and "Window(" not in plan, name


def test_latest_per_key_combines_map_side(spark):
    plan = plan_of(reconcile.ledger_latest_per_key(spark, _tables()))
    assert "partial_max(" in plan


@pytest.mark.parametrize("name", ["order_items_exploded", "order_payments_exploded",
                                  "order_status_labels", "warehouse_daily_orders",
                                  "order_paid_mismatch", "order_label_counts",
                                  "date_parse_failures"])
def test_each_document_is_parsed_once(spark, name):
    import re

    plan = plan_of(getattr(orders, name)(spark, _tables()))
    details = [n for n in re.split(r"\n(?=\(\d+\) )", plan) if n.startswith("(")]
    # Nodes that parse the raw document text (not a smaller piece cut from it).
    parsing = [n.splitlines()[0] for n in details
               if re.search(r"from_json\([^\n]*content#\d+", n)]
    assert len(parsing) == 1, (name, parsing)
