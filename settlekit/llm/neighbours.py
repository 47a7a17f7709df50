"""Approximate nearest neighbours by cosine, with forests of hash prefixes.

The vectors are dealt into blocks.  Each block has a forest: per tree, every
vector's string of random-hyperplane bits, sorted.  A query descends each tree
to its longest matching prefix, then ascends in all trees at once, one bit at a
time, until the ranges that share its prefix hold enough candidates.  Those are
scored exactly, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.session import ship_package

_BITS = 32


def _forest(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Hash strings as 32-bit numbers: one row per tree."""
    bits = (vectors @ planes > 0).reshape(len(vectors), -1, _BITS)
    return (bits @ (np.uint64(1) << np.arange(_BITS - 1, -1, -1, dtype=np.uint64))).T


def _search(k: int, trees: int, share: float):
    def search(group: pa.Table) -> pa.Table:
        asks = group["query"].to_numpy()
        ids = group["id"].to_numpy()
        vectors = group["vector"].combine_chunks()
        vectors = (vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors).flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        own_ids, first = np.unique(ids[~asks], return_index=True)
        data = vectors[~asks][first]
        ask_ids, first = np.unique(ids[asks], return_index=True)
        queries = vectors[asks][first]
        out = []
        if len(data) and len(queries):
            # equal vectors stand once in the forest, or a common one would crowd out all others
            rows, which = np.unique(data, axis=0, return_inverse=True)
            order = np.argsort(which.reshape(-1), kind="stable")
            bounds = np.searchsorted(which.reshape(-1)[order], np.arange(len(rows) + 1))
            unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            planes = np.random.default_rng(7).standard_normal((data.shape[1], trees * _BITS))
            strings, wanted = _forest(rows, planes), _forest(queries, planes)
            sort = np.argsort(strings, axis=1, kind="stable")
            low = np.zeros((_BITS + 1, trees, len(queries)), np.int64)
            high = np.zeros_like(low)
            for tree in range(trees):
                line = strings[tree][sort[tree]]
                for depth in range(_BITS + 1):
                    width = np.uint64(_BITS - depth)
                    start = (wanted[tree] >> width) << width
                    low[depth, tree] = np.searchsorted(line, start)
                    high[depth, tree] = np.searchsorted(line, start + (np.uint64(1) << width))
            enough = trees * max(k + 1, share * len(rows))
            depth = np.maximum(((high - low).sum(1) >= enough).sum(0) - 1, 0)  # the deepest level with enough
            for q, (own, at) in enumerate(zip(ask_ids, depth, strict=True)):
                seen = np.zeros(len(rows), bool)
                for tree in range(trees):
                    seen[sort[tree, low[at, tree, q]:high[at, tree, q]]] = True
                found = np.flatnonzero(seen)
                near = unit[found] @ queries[q]
                if len(found) > 4 * (k + 1):
                    edge = np.partition(near, -(k + 1))[-(k + 1)]
                    found = found[near >= edge - 1e-9 * abs(edge) - 1e-12 * np.linalg.norm(queries[q])]
                score = ((rows[found] * queries[q]).sum(1)
                         / (np.sqrt((rows[found] ** 2).sum(1)) * np.sqrt((queries[q] ** 2).sum())))
                hits = [(-s, i) for s, r in zip(score.tolist(), found, strict=True)
                        for i in own_ids[order[bounds[r]:min(bounds[r + 1], bounds[r] + k + 1)]].tolist() if i != own]
                out += [(own, i, -s) for s, i in sorted(hits)[:k]]
        columns = list(zip(*out, strict=True)) or [()] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})
    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 24, share: float = 0.04,
            block_rows: int = 8192, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors found nearest to each query by cosine, never the query's own id.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score`` (the exact
    cosine in double precision); ties go to the smaller id.  ``share`` of a
    block, per tree, is what a query looks at, at least: more raises recall and
    time.  Null and zero vectors and those with null or non-finite components
    take no part, nor do rows without an id.  Rows that repeat an id count once.
    Vectors meet only queries of their own length.
    """
    ship_package(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        good = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                & F.exists("vector", lambda x: x != 0))
        return (df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & good).withColumn("size", F.size("vector")))

    data, asked = clean(vectors), clean(queries)
    blocks = max(1, -(-vectors.count() // block_rows))
    rounds = max(1, -(-queries.count() // (2 * block_rows)))
    # every block of vectors meets every block of queries
    data = (data.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("long"))
            .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1)))).withColumn("query", F.lit(False)))
    asked = (asked.withColumn("round", F.pmod(F.xxhash64("id"), F.lit(rounds)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).withColumn("query", F.lit(True)))
    found = data.unionByName(asked).groupBy("size", "block", "round").applyInArrow(
        _search(k, trees, share), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
