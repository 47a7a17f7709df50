"""Keyed snapshot merges and quarantine routing."""

from __future__ import annotations

import os

from settlekit import sinks

RAW = ("data_id string, wms_name string, content string, create_time string, edit_time string, "
       "data_type string, dayid string")


def test_merge_keeps_the_latest_version(spark, scratch):
    target = os.path.join(scratch, "docs")
    first = spark.createDataFrame([
        ("o1", "w", '{"items": []}', "c", "2024-03-01 00:00:00", "saleOrder", "20240301"),
        ("o2", None, '{"items": []}', "c", "2024-03-01 00:00:00", "saleOrder", "20240301")], RAW)
    second = spark.createDataFrame([
        ("o1", "w", '{"items": [], "v": 2}', "c", "2024-03-02 00:00:00", "saleOrder", "20240302"),
        ("o2", None, '{"items": [], "v": 0}', "c", "2024-02-28 00:00:00", "saleOrder", "20240302")], RAW)
    assert sinks.merge_documents(spark, first, target) == 1
    os.makedirs(os.path.join(target, "version=2"))      # a merge that died mid-write
    assert sinks.merge_documents(spark, second, target) == 3
    got = {(r.data_id, r.wms_name): (r.dayid, r.n_versions)
           for r in sinks.read_snapshot(spark, target).collect()}
    assert got == {("o1", "w"): ("20240302", 2), ("o2", None): ("20240301", 2)}
    before = sorted(map(str, sinks.read_snapshot(spark, target).collect()))
    assert sinks.merge_documents(spark, second, target) == 4     # the same load again
    assert sorted(map(str, sinks.read_snapshot(spark, target).collect())) == before


def test_route_documents_in_one_pass(spark, scratch):
    raw = spark.createDataFrame([
        ("o1", "w", '{"items": []}', "c", "e", "saleOrder", "d"),
        ("o2", "w", "{bad", "c", "e", "saleOrder", "d"),
        ("o3", None, '{"items": []}', "c", "e", "saleOrder", "d"),
        ("o4", "w", '{"items": []}', "c", "e", "other", "d")], RAW)
    target = os.path.join(scratch, "routed")
    sinks.route_documents(raw, target)
    back = spark.read.parquet(target)
    got = {(r.data_id, r.status, r.reason) for r in back.collect()}
    assert got == {("o1", "loaded", None), ("o2", "quarantined", "bad_json"),
                   ("o3", "quarantined", "missing_wms")}


def test_daily_order_load_is_rerunnable(spark, scratch):
    from settlekit.sources.tables import read_daily_table

    raw = spark.createDataFrame([
        ("o1", "w", '{"items": [{"sku_id": "S1"}], "pays": [{"amount": "2"}]}', "c", "e", "saleOrder", "20240301"),
        ("o2", "w", "{bad", "c", "e", "saleOrder", "20240301"),
        ("o3", "w", '{"items": []}', "c", "e", "saleOrder", "20240302")], RAW)
    items = spark.createDataFrame([("S1", "normal", "20240301")], "sku_id string, sku_type string, dayid string")
    bundles = spark.createDataFrame([], "sku_id string, dayid string")
    lines, routed = os.path.join(scratch, "lines"), os.path.join(scratch, "routed")
    for _ in range(2):
        sinks.load_order_day(raw, bundles, items, "20240301", lines, routed)
    got = read_daily_table(spark, lines).collect()
    assert [(r.data_id, r.sku_type, str(r.paid_amt), r.dayid) for r in got] == [
        ("o1", "normal", "2.0000", "20240301")]
    back = spark.read.parquet(os.path.join(routed, "20240301"))
    assert {(r.data_id, r.status) for r in back.collect()} == {("o1", "loaded"), ("o2", "quarantined")}
