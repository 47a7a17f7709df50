"""Hard negatives against a search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from settlekit.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain(rows: list[tuple], anchors: list[int], scale: int = 256) -> set[tuple]:
    """Every pair of rows is scored."""
    own = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            own.setdefault(i, ([math.floor(scale * x) for x in v], label))
    out = set()
    for a in set(anchors) & set(own):
        vector, label = own[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other) for i, (v, other) in own.items()
                        if i != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            close = [(-s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out |= {(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(close, 1)}
    return out


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_those_of_a_full_search(spark, spread):
    # clusters of vectors with lengths from 0.1 to 10, so that lengths and coordinates both rule rows out
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((6, 8))
    own = centres[draw.integers(0, 6, 900)] + spread * draw.standard_normal((900, 8))
    own *= 10 ** draw.uniform(-1, 1, (900, 1)) / np.linalg.norm(own, axis=1, keepdims=True)
    own[100:160] = own[100]
    rows = [(i, v.tolist(), int(draw.integers(0, 3))) for i, v in enumerate(own)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(table, table.where("vec_id % 20 = 0"), block_rows=200).collect()
    assert {tuple(r) for r in found} == plain(rows, list(range(0, 900, 20)))
    assert len(found) == len({tuple(r) for r in found}) > 100


def test_odd_vectors_and_huge_components(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [0.9, 0.0], 2), (4, [0.0, 0.0], 2), (5, None, 1), (6, [1.0, None], 2), (7, [float("nan"), 1.0], 2),
            (8, [float("inf"), 1.0], 2), (9, [1.0, 0.0], None), (None, [1.0, 0.0], 2), (10, [1.0], 2), (11, [], 2), (12, [0.9, 0.0], 2), (12, [0.9, 0.0], 2),
            (13, [-1.0, 0.0], 3), (14, [-1.0, 0.0], 1), (15, [0.0, 0.0], 1), (16, [3e5, 7.0], 4), (17, [3e5, 5.0], 4), (18, [3e5, 3.0], 5)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", rank string")
    found = hard_negatives(table, table).collect()
    assert {tuple(r) for r in found} == plain(rows, [r[0] for r in rows if r[0]]) and len(found) > 10
    assert hard_negatives(table.limit(0), table).count() == hard_negatives(table, table.limit(0)).count() == 0
