"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Only documents carry labels, so tokens get theirs first: a word is toxic if it
stands in many different contexts in toxic documents and in hardly any in clean
ones.  Contexts are counted, not documents, and equal texts count once, so a
much-copied text neither makes its words toxic nor hides the toxic ones.  The chain is trained on these tokens with features of the word,
its beginning and its end.  Forward-backward gives every token's marginal; runs
of likely tokens are the spans, and the likeliest token scores the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm import words as W
from settlekit.llm.stages import lookup
from settlekit.session import ship_package

BUCKETS = 1 << 22
#: Bits of a feature's hash: the lower ones are its bucket, the others tell it from what else falls there.
_HASH = np.uint64((1 << 46) - 1)
#: Tokens in one chain; longer texts are several chains.
CHAIN = 64

_LETTER = np.ones(256, bool)
_LETTER[[b for b in range(33, 127) if not chr(b).isalnum()]] = False


def _tokens(c: W.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes of each word (columns: word, beginning, end), and its bounds without outer punctuation."""
    starts, ends = c.starts.copy(), c.ends.copy()
    for edge, step in ((starts, 1), (ends, -1)):
        rest = np.arange(len(starts))
        while len(rest := rest[(ends[rest] - starts[rest] > 1) & ~_LETTER[c.data[edge[rest] - (step < 0)]]]):
            edge[rest] += step
    columns = [W.word_hashes(c, starts, ends), W.word_hashes(c, starts, np.minimum(ends, starts + 5)) + np.uint64(1),
               W.word_hashes(c, np.maximum(starts, ends - 5), ends) + np.uint64(2)]
    return np.stack([(W.mix(h) & _HASH).astype(np.int64) for h in columns], 1), starts, ends


@dataclass
class Model:
    """Weights of the toxic tag by feature bucket, its bias, and the chain's transition factors [from, to].

    ``known`` has the hash of each bucket's feature in training; others get no weight.
    """
    weights: np.ndarray
    known: np.ndarray
    bias: float
    moves: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How likely each token is toxic, given its whole chain."""
        if not len(features):
            return np.zeros(0)
        bucket = features % BUCKETS
        weights = np.where(self.known[bucket] == features // BUCKETS, self.weights[bucket], 0)
        odds = np.exp(np.clip(weights.sum(1) + self.bias, -30, 30))
        place, rows = _chains(offsets)
        table = np.ones((rows, CHAIN))
        table.reshape(-1)[place] = odds
        return _marginals(table, self.moves)[0].reshape(-1)[place]


def _chains(offsets: np.ndarray) -> tuple[np.ndarray, int]:
    """The cell of each token in a table with one chain per row, and the number of rows."""
    n = np.diff(offsets)
    rows = -(-n // CHAIN)
    first = np.cumsum(rows) - rows
    within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], n)
    return np.repeat(first, n) * CHAIN + within, int(rows.sum())


def _marginals(odds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward on ratios of the toxic to the clean tag."""
    ahead, behind = np.empty_like(odds), np.ones_like(odds)
    ahead[:, 0] = odds[:, 0]
    for t in range(1, odds.shape[1]):
        before = ahead[:, t - 1]
        ahead[:, t] = odds[:, t] * (moves[0, 1] + before * moves[1, 1]) / (moves[0, 0] + before * moves[1, 0])
    for t in range(odds.shape[1] - 2, -1, -1):
        after = odds[:, t + 1] * behind[:, t + 1]
        behind[:, t] = (moves[1, 0] + after * moves[1, 1]) / (moves[0, 0] + after * moves[0, 1])
    both = ahead * behind
    return both / (1 + both), ahead, behind


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for c in W.chunks(batch["text"], W.LOWER):
            features = _tokens(c)[0]
            yield pa.RecordBatch.from_arrays([
                batch["label"].slice(c.first, c.n),
                pa.ListArray.from_arrays(pa.array(3 * c.word_offsets, pa.int32()), pa.array(features.reshape(-1)))],
                names=["label", "features"])


def toxic_words(features: np.ndarray, toxic: np.ndarray, least: int = 8, times: float = 20.0, fresh: float = 0.4) -> np.ndarray:
    """Buckets of words that toxic texts have in at least ``least`` contexts, at ``times`` the clean rate.

    A context is the words on both sides.  At least ``fresh`` of a word's places
    must have a context of their own, which the words of nearly equal texts
    don't, unless it has four times as many contexts as it needs.
    """
    word = features[:, 0].astype(np.uint64)
    around = W.mix(np.roll(word, 1) * np.uint64(BUCKETS) + np.roll(word, -1))
    context = (word << np.uint64(40)) | (around >> np.uint64(24))
    kinds = np.unique(word[toxic])

    def count(words: np.ndarray) -> np.ndarray:
        """How often each of ``kinds`` is among the words."""
        words.sort()
        return np.searchsorted(words, kinds, "right") - np.searchsorted(words, kinds)

    seen = [count(np.unique(context[toxic == t]) >> np.uint64(40)) for t in (False, True)]
    places = count(word[toxic])
    rate = (seen[1] + 0.5) / (toxic.sum() + 1) / ((seen[0] + 0.5) / ((~toxic).sum() + 1))
    often = (seen[1] >= least) & ((seen[1] >= fresh * places) | (seen[1] >= 4 * least)) & (rate >= times)
    return kinds[often].astype(np.int64)


def _first_copies(words: np.ndarray, toxic: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which tokens are in the first of the texts with the same words and label."""
    n = np.diff(offsets)
    within = (np.arange(len(words)) - np.repeat(offsets[:-1], n)).astype(np.uint64)
    prints = W.slice_sums(W.mix(words.astype(np.uint64) ^ W.mix(2 * within + toxic)), offsets)
    first = np.zeros(len(n), bool)
    first[np.unique(prints, return_index=True)[1]] = True
    return np.repeat(first, n)


def train(rows: DataFrame, epochs: int = 4, rate: float = 0.5) -> Model:
    """Learn from ``label`` (1: toxic) and ``text``; the rows must be bounded, their tokens are trained on here."""
    ship_package(rows.sparkSession)
    table = rows.select("label", "text").where("label is not null").mapInArrow(_sequences, "label int, features array<long>").toArrow()
    own = table["features"].combine_chunks()
    own = own if isinstance(own, pa.Array) else pa.concat_arrays(own.chunks or [pa.array([], pa.list_(pa.int64()))])
    features = own.flatten().to_numpy(zero_copy_only=False).reshape(-1, 3)
    many = np.diff(own.offsets.to_numpy()) // 3
    labels = table["label"].to_numpy() == 1
    del table, own  # as large as all that follows
    toxic = np.repeat(labels, many)
    known = np.full(BUCKETS, -1, np.int32)
    known[features % BUCKETS] = features // BUCKETS
    features = (features % BUCKETS).astype(np.int32)
    model = Model(np.zeros(BUCKETS, np.float32), known, -6.0, np.array([[1.0, 1.0], [1.0, 1.0]]))
    if not toxic.any() or toxic.all():
        return model
    offsets = np.concatenate(([0], np.cumsum(many)))
    once = _first_copies(features[:, 0], toxic, offsets)
    words = toxic_words(features[once], toxic[once], max(8, int(labels.sum()) // 100))
    tagged = np.isin(features[:, 0], words) & toxic
    place, n = _chains(offsets)
    cells = np.full(n * CHAIN, -1)
    cells[place] = np.arange(len(features))
    cells = cells.reshape(n, CHAIN)
    # chains with toxic tokens, and as many others again and again; the rest teaches nothing new
    has = np.flatnonzero(np.append(tagged, False)[cells].any(1))
    draw = np.random.default_rng(5)
    others = np.setdiff1d(np.arange(n), has)
    logs = np.zeros((2, 2))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rows_now = draw.permutation(np.concatenate((has, draw.choice(others, min(len(others), 4 * len(has) + 64), replace=False))))
        for at in range(0, len(rows_now), 32):
            own = cells[rows_now[at:at + 32]]
            real = own >= 0
            x, y = features[own], (tagged[own] & real).astype(float)
            odds = np.where(real, np.exp(np.clip(model.weights[x].sum(2) + model.bias, -30, 30)), 1.0)
            chance, ahead, behind = _marginals(odds, model.moves)
            error = np.where(real, y - chance, 0)
            np.add.at(model.weights, x.reshape(-1), np.repeat(step * error.reshape(-1), 3))
            model.bias += step * error.sum() / real.sum()
            after = odds[:, 1:] * behind[:, 1:]
            joint = np.stack([np.ones_like(after) * model.moves[0, 0], after * model.moves[0, 1],
                              ahead[:, :-1] * model.moves[1, 0], ahead[:, :-1] * after * model.moves[1, 1]])
            joint /= joint.sum(0)
            pairs = real[:, 1:]
            truth = (2 * y[:, :-1] + y[:, 1:]).astype(int)
            for k in range(4):
                logs[k // 2, k % 2] += step * ((truth == k) - joint[k])[pairs].mean() if pairs.any() else 0
            model.moves = np.exp(np.clip(logs, -5, 5))
    return model


def _tag(batches: Iterator[pa.RecordBatch], shared, threshold: float) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for batch in batches:
        for c in W.chunks(batch.column(1), W.LOWER):
            features, starts, ends = _tokens(c)
            chance = model.marginals(features, c.word_offsets)
            worst = np.zeros(c.n)
            full = np.flatnonzero(np.diff(c.word_offsets))
            if len(full):
                worst[full] = np.maximum.reduceat(chance, c.word_offsets[:-1][full])
            spans: list[list[dict]] = [[] for _ in range(c.n)]
            hits = np.flatnonzero(chance >= threshold)
            of = np.searchsorted(c.word_offsets, hits, "right") - 1
            for k, i in zip(hits.tolist(), of.tolist(), strict=True):
                begin, end = int(starts[k] - c.offsets[i]), int(ends[k] - c.offsets[i])
                if spans[i] and spans[i][-1]["word"] == k - 1:
                    spans[i][-1].update(end=end, word=k)
                else:
                    spans[i].append({"start": begin, "end": end, "word": k})
            for i in np.unique(of).tolist():  # bytes to characters
                lead = np.cumsum((c.data[c.offsets[i]:c.offsets[i + 1]] & 0xC0) != 0x80)
                for span in spans[i]:
                    span["start"], span["end"] = int(lead[span["start"]]) - 1, int(lead[span["end"] - 1])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(c.first, c.n), pa.array(worst),
                pa.array([[{"start": s["start"], "end": s["end"]} for s in own] for own in spans],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=["id", "score", "spans"])


def tag(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Score every row of ``id`` and ``text``, with its toxic spans.

    Returns ``id``, ``score`` (0 to 1) and ``spans`` (characters ``start`` to
    ``end``, end exclusive).  Null and empty texts score 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("id", "text").mapInArrow(lambda b: _tag(b, shared, threshold),
                                                "id long, score double, spans array<struct<start: long, end: long>>")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that score under ``threshold``, with all their columns; rows without an id stay."""
    scored = tag(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null"), model)
    away = scored.where(F.col("score") >= threshold).select(F.col("id").alias(id_column)).distinct()
    return lookup(docs, away, id_column, "left_anti").select(*docs.columns)
