"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Every anchor meets all rows in blocks.  A block sorts its rows into buckets of
similar length and keeps, per bucket, a sorted list of each coordinate of the
unit vectors.  The score that an anchor still needs bounds the angle to a row,
and so the range in which the row's coordinates may lie.  The ranges for the
anchor's largest coordinates are cut out of the sorted lists, and only rows that
lie in all of them are scored.  A bucket too short for the score is passed over.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.llm.stages import stored
from settlekit.session import ship_package

#: Coordinates of an anchor whose ranges are intersected.
_FOCUS = 8
#: Buckets per doubling of the length.
_LEVELS = 4
_EXACT = 2.0**53


class _Bucket:
    """Rows of similar length: their places in the block, and sorted lists of each coordinate."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.rows, self.vectors = rows, vectors[rows]
        self.longest = float(lengths[rows].max())
        unit = (self.vectors / np.maximum(lengths[rows], 1e-300)[:, None]).T
        self.order = np.argsort(unit, axis=1, kind="stable")
        self.values = np.take_along_axis(unit, self.order, 1)

    def feasible(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | slice | None:
        """Rows whose inner product with the anchor may reach ``least``; None if no row's can."""
        if least <= 0:
            return slice(None)
        cosine = least / max(length * self.longest, 1e-300)
        if cosine > 1 + 1e-9:
            return None
        angle, unit = np.arccos(min(cosine, 1.0)), anchor / length
        focus = np.argsort(-np.abs(unit))[:_FOCUS]
        own = np.arccos(np.clip(unit[focus], -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - 1e-9, np.cos(np.maximum(own - angle, 0)) + 1e-9
        n, ranges = len(self.rows), []
        for i, a, b in zip(focus, low, high, strict=True):
            first, last = np.searchsorted(self.values[i], (a, b))
            if last - first < n:
                ranges.append(self.order[i, first:last])
        if not ranges:
            return slice(None)
        hits = np.zeros(n, np.int8)
        for own_range in ranges:
            hits[own_range] += 1
        return np.flatnonzero(hits == len(ranges))

    def scores(self, anchor: np.ndarray, length: float, which: np.ndarray | slice) -> np.ndarray:
        own = self.vectors[which]
        if length * self.longest < _EXACT:  # every partial sum is then a whole number that a double holds
            return (own @ anchor).astype(np.int64)
        return own.astype(np.int64) @ anchor.astype(np.int64)


def _buckets(vectors: np.ndarray) -> list[_Bucket]:
    """The longest first."""
    lengths = np.sqrt((vectors**2).sum(1))
    level = np.where(lengths > 0, np.floor(_LEVELS * np.log2(np.maximum(lengths, 1e-300))), -(2.0**20))
    return [_Bucket(np.flatnonzero(level == own), vectors, lengths) for own in np.unique(level)[::-1]]


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    if len(scores) > 4 * k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= edge)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    if not len(column):
        return np.zeros((0, 0))
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]).reshape(len(column), -1)


def _halves(group: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, list[_Bucket]]:
    asks = group.filter(group["ask"])
    rows = group.filter(pc.invert(group["ask"]))
    vectors = _matrix(rows["vector"])
    return asks, rows["id"].to_numpy(), rows["label"].to_numpy(), _buckets(vectors) if len(vectors) else []


def _best(k: int) -> Callable[[pa.Table], pa.Table]:
    """The first ``k`` rows of a block for each anchor, itself left out."""
    def run(group: pa.Table) -> pa.Table:
        asks, ids, _, buckets = _halves(group)
        out = []
        for own, anchor in zip(asks["id"].to_pylist(), _matrix(asks["vector"]), strict=True):
            length = float(np.sqrt(anchor @ anchor))
            best, names = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for bucket in buckets:
                which = bucket.feasible(anchor, length, float(best[-1]) if len(best) == k else 0.0)
                if which is None:
                    break  # the other buckets are shorter still
                found = ids[bucket.rows[which]]
                score = bucket.scores(anchor, length, which)
                score, found = np.concatenate((best, score[found != own])), np.concatenate((names, found[found != own]))
                first = _first(score, found, k)
                best, names = score[first], found[first]
            out += [(own, i, s) for i, s in zip(names.tolist(), best.tolist(), strict=True)]
        columns = list(zip(*out, strict=True)) or [()] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor_id", "id", "score"), columns, strict=True)})
    return run


_PAIR = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")


def _close(k: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """The first ``k`` rows of a block for each positive: of another label, from ``percent`` of its score up to all of it."""
    def run(group: pa.Table) -> pa.Table:
        asks, ids, labels, buckets = _halves(group)
        out = []
        for own, label, positives, anchor in zip(asks["id"].to_pylist(), asks["label"].to_pylist(), asks["positives"].to_pylist(),
                                                 _matrix(asks["vector"]), strict=True):
            length = float(np.sqrt(anchor @ anchor))
            least = min(-(-percent * p["score"] // 100) for p in positives)
            score, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for bucket in buckets:
                which = bucket.feasible(anchor, length, float(least))
                if which is None:
                    break
                scored, rows = bucket.scores(anchor, length, which), bucket.rows[which]
                kept = (scored >= least) & (labels[rows] != label)
                score.append(scored[kept])
                found.append(ids[rows[kept]])
            score, found = np.concatenate(score), np.concatenate(found)
            for p in positives:
                inside = np.flatnonzero((score <= p["score"]) & (score >= -(-percent * p["score"] // 100)))
                first = inside[_first(score[inside], found[inside], k)]
                out += [(own, p["id"], p["score"], i, s) for i, s in zip(found[first].tolist(), score[first].tolist(), strict=True)]
        columns = list(zip(*out, strict=True)) or [()] * 5
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(_PAIR, columns, strict=True)})
    return run


def _meet(rows: DataFrame, asks: DataFrame, keys: list[str], block_rows: int, run: Callable, schema: str) -> DataFrame:
    """Let every anchor meet all rows with its keys, in blocks of about ``block_rows`` rows."""
    sizes = rows.groupBy(keys).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    rounds = max(1, -(-asks.count() // (2 * block_rows)))
    place = lambda parts: F.pmod(F.xxhash64("id"), parts).cast("int")
    met = (rows.join(sizes, keys).withColumn("block", place(F.col("blocks")))
           .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1)))).withColumn("ask", F.lit(False)))
    asked = (asks.join(sizes, keys).withColumn("round", place(F.lit(rounds)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("ask", F.lit(True)))
    # a fixed number of partitions: by their bytes alone, all blocks would end up in a few tasks
    cells = rounds * max(1, -(-rows.count() // block_rows))
    return (met.unionByName(asked, allowMissingColumns=True).drop("blocks").repartition(2 * cells, *keys, "block", "round")
            .groupBy(*keys, "block", "round").applyInArrow(run, schema))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, k: int = 5, percent: int = 80, scale: int = 256,
                   block_rows: int = 8192, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives, the ``k`` hardest rows of another label.

    ``anchors`` names the rows of ``vectors`` to ask for, by id.  Components count
    as ``floor(scale * x)``, and a score is the inner product of these whole
    numbers, which must fit 64 bits; higher scores come first, ties by the smaller
    id.  An anchor's positives are the first ``positives`` other rows of its label.
    Of the rows of other labels those count whose score is at most the positive's,
    and at least ``percent`` / 100 of it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id or label, and
    vectors that are null or hold null or non-finite components, take no part.
    Rows that repeat an id count once, as the one with the smallest label and
    vector.  Vectors meet only those with as many components.
    """
    ship_package(vectors.sparkSession)
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                            F.col(vector_column).cast("array<double>").alias("vector"))
             .where(F.col("id").isNotNull() & F.col("label").isNotNull() & good & (F.size("vector") > 0)))
    whole = F.transform("vector", lambda x: F.floor(scale * x).cast("double"))
    rows = stored(clean.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
                  .select("id", "label", F.size("vector").alias("size"), whole.alias("vector")), "negatives")
    asks = rows.join(anchors.select(F.col(id_column).cast("long").alias("id")).distinct(), "id", "left_semi")
    near = _meet(rows, asks, ["size", "label"], block_rows, _best(positives), "anchor_id long, id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
              .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    pairs = _meet(rows, stored(asks.join(chosen, "id"), "negatives"), ["size"], block_rows, _close(k, percent),
                  ", ".join(f"{name} long" for name in _PAIR))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
