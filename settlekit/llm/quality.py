"""A text quality score learnt from labelled documents.

Every word and every short run of characters is hashed to a learnt vector; the
mean of a document's vectors goes through a softmax over two labels.  Vectors
and output weights are trained together by stochastic gradient descent in NumPy.
For scoring, each vector is first reduced to what it adds to the output, so a
document's score is a mean of single numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.llm import words as W
from settlekit.llm.stages import lookup, stored
from settlekit.session import ship_package

BUCKETS = 1 << 16
GRAMS = (3, 4)
#: Neutral features that every document has besides its own, so that a few words settle little.
NEUTRAL = 50


def _features(c: W.Chunk) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of a chunk's words and character n-grams, each with offsets by text."""
    words = W.word_hashes(c)
    again = np.concatenate(([False], words[1:] == words[:-1]))[:len(words)]
    # a word that repeats the one before it counts as the same feature whatever it says
    out = [(np.where(again, 1, words & np.uint64(BUCKETS - 1)).astype(np.int32), c.word_offsets)]
    eights = np.ndarray((len(c.data) - 7,), "<u8", c.data.data, strides=(1,))[:-1]
    for n in GRAMS:
        # a text's last places reach into the next text; they count for neither
        keep = np.ones(len(eights), bool)
        for back in range(1, n):
            edge = c.offsets[1:] - back
            keep[edge[edge >= 0]] = False
        gram = eights[keep] << np.uint64(64 - 8 * n)
        gram = (gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        out.append(((gram >> np.uint64(48)).astype(np.int32) ^ np.int32(n * 2654), np.concatenate(([0], np.cumsum(keep)))[c.offsets]))
    return out


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for c in W.chunks(batch["text"]):
            parts = _features(c)
            for i in range(c.n):
                own, many = np.unique(np.concatenate([v[at[i]:at[i + 1]] for v, at in parts]), return_counts=True)
                yield pa.RecordBatch.from_arrays([batch["label"].slice(c.first + i, 1), pa.array([own], pa.list_(pa.int32())),
                                                  pa.array([many.astype(np.int32)], pa.list_(pa.int32()))], names=["label", "bucket", "many"])


#: Bytes of text that a model learns from, at most: what its training needs in memory follows from this.
TRAINED_BYTES = 12_000_000


def sample(labelled: DataFrame, docs: DataFrame, limit: int, most_bytes: int = TRAINED_BYTES) -> DataFrame:
    """Texts of up to ``limit`` labelled documents, half of each label where there are enough.

    ``labelled`` has ``id`` and ``label`` (0 or 1), ``docs`` has ``id`` and ``text``.
    Which ones are taken depends on a hash of their ids alone, until they hold
    ``most_bytes`` together; texts over a hundredth of that are passed over.
    """
    parts = [labelled.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(limit // 2) for label in (0, 1)]
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    found = stored(lookup(docs.select("id", "text").where(size <= most_bytes // 100), parts[0].unionByName(parts[1]).dropDuplicates(["id"]),
                          "id", "inner"), "sample")
    order = Window.orderBy(F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, 0)  # over ``limit`` sizes at most
    taken = found.select("id", size.alias("size")).select("id", F.sum("size").over(order).alias("total")).where(F.col("total") <= most_bytes)
    return found.join(taken.select("id").distinct(), "id", "left_semi").select("id", "label", "text")


def train(rows: DataFrame, size: int = 16, epochs: int = 6, rate: float = 0.5, positive: float | None = None) -> np.ndarray:
    """Learn from ``label`` and ``text``; returns each bucket's output and, last, the bias.

    ``rows`` must be bounded: their hashed counts are trained on in this process.
    ``positive`` is the share of label 1 among the documents to be scored, if it
    is not that of the rows.  Without rows of both labels every score is the share.
    """
    ship_package(rows.sparkSession)
    bags = rows.select("label", "text").where("label is not null").mapInArrow(
        _bags, "label int, bucket array<int>, many array<int>").toArrow().to_pandas()
    share = float(bags.label.mean()) if len(bags) else 0.5
    wanted = share if positive is None else positive
    prior = np.log(min(max(wanted, 1e-3), 1 - 1e-3) / (1 - min(max(wanted, 1e-3), 1 - 1e-3)))
    if share in (0.0, 1.0) or not len(bags):
        return np.append(np.zeros(BUCKETS), prior)
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 1 / size, (BUCKETS, size))
    output, bias = np.zeros((2, size)), np.zeros(2)
    order = np.lexsort((bags.bucket.map(len), bags.label))  # not the order in which Spark returned them
    labels, buckets, weights = bags.label.to_numpy(), bags.bucket.to_numpy(), [m / (m.sum() + NEUTRAL) for m in bags.many]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(order):
            own, weight = buckets[i], weights[i]
            mean = weight @ vectors[own] if len(own) else np.zeros(size)
            chance = np.exp(output @ mean + bias)
            error = chance / chance.sum()
            error[labels[i]] -= 1
            back = error @ output
            output -= step * np.outer(error, mean)
            bias -= step * 0.1 * error
            vectors[own] -= step * np.sqrt(len(own)) * np.outer(weight, back)
    prior -= np.log(share / (1 - share))  # the rows were not drawn by their true share
    return np.append(vectors @ (output[1] - output[0]), bias[1] - bias[0] + prior)


def _scores(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    weights = model.value
    table = weights[:-1].astype(np.float32)
    for batch in batches:
        for c in W.chunks(batch.column(1)):
            total, many = np.zeros(c.n), np.zeros(c.n, np.int64)
            for values, at in _features(c):
                total += W.slice_sums(table[values].astype(np.float64), at)
                many += np.diff(at)
            score = 1 / (1 + np.exp(-np.clip(total / (many + NEUTRAL) + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(c.first, c.n), pa.array(score)], names=["id", "score"])


def score(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher: label 1 likelier) of every row of ``id`` and ``text``.

    Null and empty texts have no features and get the bias alone.
    """
    ship_package(docs.sparkSession)
    weights = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("id", "text").mapInArrow(lambda b: _scores(b, weights), "id long, score double")
