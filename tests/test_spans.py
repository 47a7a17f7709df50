"""Spans of equal values, also where one key's history lies in many blocks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from settlekit.operators.spans import equal_spans, in_sequence


def _plain(rows):
    """The same spans, one key after the other."""
    out = []
    for key in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        fold = [None if r[2] is None else r[2].lower() for r in own]
        starts = [r for i, r in enumerate(own) if i == 0 or fold[i] != fold[i - 1]]
        ends = [r[1] for r in starts[1:]] + [None]
        out += [(key, i + 1, r[2], r[1], end) for i, (r, end) in enumerate(zip(starts, ends))]
    return sorted(out, key=str)


@pytest.mark.parametrize("stay", [0.0, 0.5, 0.9, 1.0])
def test_one_long_history_spreads_over_blocks(spark, stay):
    rng = random.Random(5)
    rows, status = [], "a"
    for i in range(3000):
        status = status if rng.random() < stay else rng.choice(["a", "A", "b", None])
        rows.append(("hot", i, status))
    rows += [(rng.choice(["k1", "k2", "z", None]), i, rng.choice(["a", "b"])) for i in range(3000, 3200)]
    df = spark.createDataFrame(rows, "key string, at long, status string").repartition(4)
    with_blocks = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in with_blocks}
    for k, v in with_blocks.items():
        spark.conf.set(k, v)
    try:
        seq = in_sequence(df, ["key"], ["at"])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    sizes = [r["count"] for r in seq.where("key = 'hot'").groupBy("block").count().collect()]
    assert len(sizes) >= 5 and max(sizes) < 1500
    got = [tuple(r) for r in equal_spans(seq, ["key"], "status", "at", same=F.lower).collect()]
    assert sorted(got, key=str) == _plain(rows)


def test_no_rows_and_no_keys(spark):
    df = spark.createDataFrame([], "key string, at long, status string")
    assert equal_spans(in_sequence(df, ["key"], ["at"]), ["key"], "status", "at").count() == 0
    df = spark.createDataFrame([(None, None, None)], "key string, at long, status string")
    got = equal_spans(in_sequence(df, ["key"], ["at"]), ["key"], "status", "at").collect()
    assert [tuple(r) for r in got] == [(None, 1, None, None, None)]
