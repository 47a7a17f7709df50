"""Order ETL on hand-built documents (all content made up for the test)."""

from __future__ import annotations

import json
import os
from decimal import Decimal

from settlekit.plans import orders
from settlekit.sources.tables import overwrite_partition, read_daily_table

RAW = ("data_id string, wms_name string, content string, create_time string, edit_time string, "
       "data_type string, dayid string")
DAY = "20240301"


def _doc(**fields):
    return json.dumps(fields, ensure_ascii=False)


def _raw(spark):
    item = {"sku_id": "S1", "name": "a,[b]", "is_gift": "是", "is_presale": "2",
            "refund_status": "WAITING", "sku_type": None, "buyer_paid_amount": "9"}
    item2 = {"sku_id": "S2", "is_gift": "x", "sku_type": "own"}
    rows = [
        ("o1", "w1", _doc(status="SENT", shop_status="trade_finished", pay_date="2024/01/05 03:04:05",
                          send_date="junk", f_freight="0.24", paid_amount="0.30",
                          items=[item, item2], pays=[{"amount": "0.1"}, {"amount": 0.2}]),
         "2024-03-01 00:00:00", "2024-03-01 01:00:00", "saleOrder", DAY),
        ("o2", "w1", _doc(status="Odd", items=[], pays=[]), "c", "e", "saleOrder", DAY),
        ("o3", "w1", _doc(status="sent", pays=[{"amount": "5"}]), "c", "e", "saleOrder", DAY),
        ("o4", None, _doc(items=[{"sku_id": "S1"}], pays=[{"amount": "1"}]), "c", "e", "saleOrder", DAY),
        ("o5", "w1", '{"items": [', "c", "e", "saleOrder", DAY),
        ("o1", "w1", _doc(items=[item]), "c", "e", "SaleOrder", DAY),
        ("o1", "w1", _doc(items=[item]), "c", "e", "saleOrder", "20240302"),
    ]
    return spark.createDataFrame(rows, RAW)


def _skus(spark):
    items = spark.createDataFrame([("S1", "normal", DAY), ("S1", "Normal", DAY), ("S2", "virtual", DAY)],
                                  "sku_id string, sku_type string, dayid string")
    bundles = spark.createDataFrame([("B1", DAY)], "sku_id string, dayid string")
    return bundles, items


def test_order_lines_edge_cases(spark):
    bundles, items = _skus(spark)
    lines = orders.order_lines(_raw(spark), bundles, items, DAY).collect()
    assert len(lines[0]) == 90
    by_key = {}
    for r in lines:
        by_key.setdefault(r.data_id, []).append(r)
    assert sorted(by_key) == ["o1", "o2", "o4"]          # o3 has no items; o5 is broken
    o1 = by_key["o1"]
    assert len(o1) == 3                                   # S1 has two types on the day
    assert {r.sku_type for r in o1 if r.sku_id == "S1"} == {"normal", "Normal"}
    assert [r.sku_type for r in o1 if r.sku_id == "S2"] == ["own"]
    first = [r for r in o1 if r.sku_id == "S1"][0]
    assert (first.status, first.shop_status, first.pay_date, first.send_date) == (
        "已发货", "交易成功", "20240105030405", None)
    assert (first.is_cod, first.is_gift, first.is_presale, first.refund_status) == (0, 1, 2, "退款中")
    assert first.name == "a,[b]" and first.f_freight == "0.24" and first.sub_buyer_paid_amount == "9"
    assert {r.paid_amt for r in o1} == {Decimal("0.3")}
    assert first.api_created_time == "2024-03-01 00:00:00" and first.dayid == DAY
    o2 = by_key["o2"]
    assert len(o2) == 1 and o2[0].sku_id is None and o2[0].status == "Odd"
    assert (o2[0].is_gift, o2[0].is_presale) == (0, None) and o2[0].paid_amt is None
    assert by_key["o4"][0].paid_amt is None               # NULL warehouse never joins


def test_paid_totals_pool_documents_of_a_key(spark):
    totals = {(r.data_id, r.wms_name): (r.paid_amt, r.n_docs)
              for r in orders.order_paid_totals(_raw(spark), DAY).collect()}
    assert totals[("o1", "w1")] == (Decimal("0.3"), 1)
    assert totals[("o2", "w1")] == (None, 1)
    assert totals[("o4", None)] == (Decimal("1"), 1)
    assert totals[("o5", "w1")] == (None, 1)


def test_quarantine_reasons(spark):
    got = {r.data_id: r.reason for r in orders.quarantined_documents(_raw(spark)).collect()}
    assert got == {"o3": "missing_items", "o4": "missing_wms", "o5": "bad_json"}


def test_overwrite_partition_is_static_and_idempotent(spark, scratch):
    target = os.path.join(scratch, "lines")
    df = spark.createDataFrame([("a", "20240301"), ("b", "20240302")], "v string, dayid string")
    for day in ("20240301", "20240302"):
        overwrite_partition(df.where(f"dayid = '{day}'"), target, day)
    overwrite_partition(df.where("dayid = '20240301'"), target, "20240301")
    def read():
        return sorted(tuple(r) for r in read_daily_table(spark, target).collect())

    assert read() == [("a", "20240301"), ("b", "20240302")]
    overwrite_partition(df.limit(0), target, "20240301")   # an empty rerun clears the day
    assert read() == [("b", "20240302")]


def test_date_failures_reject_impossible_times(spark):
    rows = [("d1", "w", _doc(send_date="2024-03-05 24:00:00", pay_date="2024-3-5 3:4:5",
                             order_date="2023-02-29", created="2024-02-29", modified="",
                             end_time="0000-00-00 00:00:00", plan_delivery_date="2024"),
             "c", "e", "saleOrder", DAY)]
    got = {(r.field, r.raw_value) for r in orders.date_parse_failures(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {("send_date", "2024-03-05 24:00:00"), ("order_date", "2023-02-29"), ("modified", ""),
                   ("end_time", "0000-00-00 00:00:00"), ("plan_delivery_date", "2024")}
