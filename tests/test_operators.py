"""Reusable operators against brute-force results on small built rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from settlekit.operators.aggregates import count_with_distinct
from settlekit.operators.dedup import keep_earliest, keep_latest
from settlekit.operators.lookups import lookup


def test_count_with_distinct_matches_brute_force(spark):
    rows = [("hot", f"o{i % 50}", Decimal(i)) for i in range(400)]
    rows += [("cold", "o1", Decimal(1)), ("cold", None, None), ("cold", "o2", None), (None, "o3", Decimal(2))]
    df = spark.createDataFrame(rows, "k string, d string, v decimal(10,0)")
    got = {r.k: (r.n, r.nd, r.s) for r in count_with_distinct(
        df, ["k"], "d", rows_as="n", distinct_as="nd", sums={"s": "v"}).collect()}
    expected = defaultdict(lambda: [0, set(), None])
    for k, d, v in rows:
        e = expected[k]
        e[0] += 1
        if d is not None:
            e[1].add(d)
        if v is not None:
            e[2] = v if e[2] is None else e[2] + v
    assert got == {k: (n, len(ds), s) for k, (n, ds, s) in expected.items()}


def test_keep_latest_and_earliest_with_null_keys_and_ties(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), (None, 2, "n"), (None, 5, "m")],
                               "k string, seq int, v string")
    latest = {r.k: (r.seq, r.v, r.c) for r in keep_latest(df, ["k"], ["seq"], count_as="c").collect()}
    assert latest == {"a": (3, "z", 3), None: (5, "m", 2)}
    first = {r.k: (r.seq, r.v) for r in keep_earliest(df, ["k"], ["seq"]).collect()}
    assert first == {"a": (1, "x"), None: (2, "n")}


def test_lookup_marks_hits_and_skips_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "zz")], "id int, k string")
    right = spark.createDataFrame([("a", None), ("b", "vb")], "key string, val string")
    got = {r.id: (r.r_found, r.r_val) for r in lookup(left, right, ["k"], ["key"], "r_", ["val"]).collect()}
    assert got == {1: (True, None), 2: (False, None), 3: (True, "vb"), 4: (False, None)}


def test_lookup_without_broadcast_handles_hot_and_null_keys(spark):
    left_rows = [(i, "hot") for i in range(300)] + [(1000 + i, None) for i in range(200)]
    left_rows += [(2000 + i, f"k{i % 7}") for i in range(50)]
    left = spark.createDataFrame(left_rows, "id int, k string")
    right = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(5)],
                                  "key string, val string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup(left, right, ["k"], ["key"], "r_", ["val"])
        plan_rows = joined.collect()
        from tests.test_plans import plan_of
        assert "SortMergeJoin" in plan_of(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    got = {r.id: (r.r_found, r.r_val) for r in plan_rows}
    values = dict([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(5)])
    expected = {i: ((k in values) if k is not None else False, values.get(k) if k else None)
                for i, k in left_rows}
    assert got == expected


def test_reconcile_and_card_audit_same_with_and_without_broadcast(spark):
    import os

    from settlekit.jobs import cards, reconcile
    from tests.conftest import data_dir

    tables = os.path.join(data_dir(), "odd")
    base = {
        "pay": sorted(tuple(r) for r in reconcile.reconcile_payments(spark, tables).collect()),
        "cards": sorted(tuple(r) for r in cards.audit_card_payments(spark, tables).collect()),
    }
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = {
            "pay": sorted(tuple(r) for r in reconcile.reconcile_payments(spark, tables).collect()),
            "cards": sorted(tuple(r) for r in cards.audit_card_payments(spark, tables).collect()),
        }
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert shuffled == base
