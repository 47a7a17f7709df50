"""Near copies of documents by MinHash with tensored banding.

A document is its set of word shingles.  Plain banding needs fresh MinHash
values for each of its tables.  Here two small collections of ``m`` hashes are
made, each hash joining ``width`` MinHash values, and every pair of one hash
from either collection is the key of a table: ``m * m`` tables for
``2 * m * width`` MinHash values.  With the defaults a pair of similarity 0.8
shares a table with probability 0.9999: of 14,000 such pairs one is missed.

Sharing a table only nominates a pair.  Links are confirmed on the full sets:
the documents that meet the same hub (the smallest id of a table entry) are
compared inside one task, where only the smallest number of comparisons that
settles who is connected is made.  A hub that very many documents meet is split
into blocks, and whatever its hub does not connect is compared across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm import words as W
from settlekit.llm.stages import components, lookup, stored
from settlekit.session import ship_package

#: Shingles that one block of a hub's documents may hold in all.
BLOCK_SHINGLES = 2_000_000
#: Holders of one text's shingles that are looked up at a time, about.
MEETINGS = 1 << 18

_SKETCH = "id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>"


def _sketches(batches: Iterator[pa.RecordBatch], k: int, m: int, width: int) -> Iterator[pa.RecordBatch]:
    draws = np.random.default_rng(20).integers(1, 2**63, (2 * m * width, 2), np.uint64)
    for batch in batches:
        for c in W.chunks(batch.column(1), W.LOWER):
            values, at = W.distinct(*W.shingles(W.word_hashes(c), c.word_offsets, k))
            hashes = [np.zeros(c.n, np.uint64) for _ in range(2 * m)]
            for i, (a, b) in enumerate(draws):
                least = W.slice_minima(values * (a | np.uint64(1)) + b, at)
                hashes[i // width] = W.mix(hashes[i // width] + least)
            sides = [pa.ListArray.from_arrays(pa.array(np.arange(c.n + 1) * m, pa.int32()), pa.array(
                np.stack(own, 1).reshape(-1).view(np.int64))) for own in (hashes[:m], hashes[m:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(c.first, c.n).cast(pa.int64()), pa.array(np.diff(at)),
                *(pa.array(W.slice_sums(W.mix(values + np.uint64(s)), at).view(np.int64)) for s in (1, 2)),
                *sides], names=["id", "n_shingles", "set_a", "set_b", "left", "right"])


def _connected(text: pa.Array, k: int, percent: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Which texts are connected: for each the smallest index it reaches, and whether ``first`` links to it."""
    sets, sizes = [], []
    for c in W.chunks(text, W.LOWER):
        values, at = W.distinct(*W.shingles(W.word_hashes(c), c.word_offsets, k))
        sets.append(values)
        sizes.append(np.diff(at))
    size = np.concatenate(sizes)
    at = np.concatenate(([0], np.cumsum(size)))
    values = np.concatenate(sets)
    del sets
    # shingles by value: where each one starts, who holds it, and its number in every set
    order = np.argsort(values, kind="stable")
    values = values[order]
    fresh = np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1]))
    del values
    span = np.append(np.flatnonzero(fresh), len(fresh))
    holders = np.repeat(np.arange(len(size), dtype=np.int32), size)[order]
    local = np.empty(len(order), np.int32)
    local[order] = np.cumsum(fresh, dtype=np.int32) - 1
    del order, fresh
    step = max(1, MEETINGS // len(size))

    def linked(i: int) -> np.ndarray:
        common = np.zeros(len(size), np.int64)
        for first_own in range(at[i], at[i + 1], step):
            own = local[first_own:min(first_own + step, at[i + 1])]
            many = span[own + 1] - span[own]
            where = np.arange(many.sum()) + np.repeat(span[own] - np.cumsum(many) + many, many)
            common += np.bincount(holders[where], minlength=len(size))
        return (common > 0) & (100 * common >= percent * (size + size[i] - common))

    root = np.arange(len(size))
    near = linked(first)
    near[first] = True
    root[near] = np.flatnonzero(near)[0]
    for i in np.flatnonzero(~near):
        joined = np.unique(root[linked(i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root, near


def _confirm(k: int, percent: int):
    """Compare the documents of one block: a link to the smallest id of each connected set."""
    def confirm(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("id")
        ids = group["id"].to_numpy()
        hub = group["hub"][0].as_py()
        root, near = _connected(group["text"].combine_chunks() if group["text"].num_chunks != 1 else group["text"].chunk(0),
                                k, percent, int(np.searchsorted(ids, hub)))
        return pa.table({"a": ids, "b": ids[root], "hub": group["hub"], "block": group["block"],
                         "blocks": group["blocks"], "loose": pa.array(~near)})
    return confirm


_LINKS = "a long, b long, hub long, block int, blocks int, loose boolean"


def near_copies(docs: DataFrame, k: int = 5, percent: int = 80, m: int = 10, width: int = 2,
                id_column: str = "doc_id", text_column: str = "text",
                block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row that has an id: ``id``, ``n_shingles`` (size
    of its set), ``component`` (smallest id reachable over links) and ``kept``
    (true for that smallest id).  Null, empty and blank texts have an empty set
    and are linked with nothing.  A text with fewer than ``k`` words has its
    whole sequence as its only shingle.  Rows that repeat an id get the same
    component.  Extra columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    sketches = stored(texts.mapInArrow(lambda b: _sketches(b, k, m, width), _SKETCH), "neardup")
    # equal sets are one class, looked up by its smallest id from here on
    classes = (sketches.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
               .agg(F.min(F.struct("id", "left", "right")).alias("first")))
    keys = (classes.select("first.id", "n_shingles", F.posexplode("first.left").alias("i", "l"), "first.right")
            .select("id", "n_shingles", "i", "l", F.posexplode("right").alias("j", "r"))
            .select("id", "n_shingles", F.xxhash64("i", "j", "l", "r").alias("key")))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    meets = stored(keys.join(hubs, "key").where("id <> hub").select("id", "hub", "n_shingles").distinct(), "neardup")
    blocks = (meets.groupBy("hub").agg(F.sum("n_shingles").alias("total"))
              .select("hub", F.ceil(F.col("total") / block_shingles).cast("int").alias("blocks")))
    members = (meets.join(blocks, "hub")
               .select("id", "hub", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
               .unionByName(blocks.select(F.col("hub").alias("id"), "hub", "blocks",
                                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))))
    texts = lookup(texts, members.select("id").distinct(), "id", "inner")
    links = stored(members.join(texts, "id").groupBy("hub", "block").applyInArrow(_confirm(k, percent), _LINKS), "neardup")
    split = links.where("blocks > 1")
    edges = links.select("a", "b")
    if not split.where("loose").isEmpty():
        edges = edges.unionByName(_across(split, texts, k, percent))
    same = sketches.where("n_shingles > 0").select("id", "set_a", "set_b", "n_shingles").join(
        classes.select("set_a", "set_b", "n_shingles", F.col("first.id").alias("b")), ["set_a", "set_b", "n_shingles"])
    found = components(edges.unionByName(same.where("id <> b").select(F.col("id").alias("a"), "b")), "neardup")
    component = F.coalesce("component", "id")
    return (sketches.select("id", "n_shingles").join(found.withColumnRenamed("node", "id"), "id", "left")
            .select("id", "n_shingles", component.alias("component"), (component == F.col("id")).alias("kept")))


def _across(split: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Links between blocks of one hub: what the hub does not connect, against all other blocks."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = split.select(F.col("a").alias("id"), "hub", "block", "blocks", "loose")
    moved = rows.where("loose").select("id", "hub", "block", "blocks", other).where("other <> block")
    met = rows.select("id", "hub", F.col("block").alias("other"), "blocks",
                      F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).where("other <> block")
    pairs = moved.unionByName(met).distinct()
    # the hub stands in every block, so each pair of blocks has it
    cell = (F.col("block") * F.col("blocks") + F.col("other")).alias("block")
    return (pairs.select("id", "hub", "blocks", cell).join(texts, "id").groupBy("hub", "block")
            .applyInArrow(_confirm(k, percent), _LINKS).select("a", "b"))


def drop_near_copies(docs: DataFrame, k: int = 5, percent: int = 80, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Keep one document of each group of near copies, with all its columns.

    The smallest id of a group stays.  Of rows that repeat an id one stays;
    rows without an id are kept as they are.
    """
    gone = near_copies(docs, k, percent, id_column=id_column, text_column=text_column).where("not kept")
    named = docs.where(F.col(id_column).isNotNull())
    left = lookup(named, gone.select(F.col("id").alias(id_column)).distinct(), id_column, "left_anti")
    return left.dropDuplicates([id_column]).select(*docs.columns).unionByName(docs.where(F.col(id_column).isNull()))
