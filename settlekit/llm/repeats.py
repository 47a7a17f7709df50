"""Removal of long word passages that an earlier document already has.

The texts are parsed by recompression.  In every round equal neighbours (runs)
and then certain pairs of neighbours are named, and the name replaces them; a
name is a hash of what it stands for, so it is the same in every document.
Which pairs merge depends on the two symbols alone, so equal passages get equal
symbols except near their ends.  For every symbol the parse also tracks the
stretch of words that decided it.  A symbol whose stretch lies inside a window
is thus a function of that window's words: if the symbol occurs in one document
only, so does the window.

That leaves the windows all of whose high-level symbols are shared.  They are
verified by 128-bit hashes of their words, over all documents, so the result is
exact: the symbols only spare the hashing of text that cannot repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm import words as W
from settlekit.llm.stages import lookup, stored
from settlekit.session import ship_package

_ROUNDS = 12
_K = np.uint64(0x9E3779B97F4A7C15)


def parse(hashes: np.ndarray, offsets: np.ndarray, grown: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name runs and pairs of words until symbols stand for ``grown`` words or more.

    Returns those symbols and the bounds of the words that decided each, as
    positions in which text i starts at ``offsets[i] + i + 1``: the places
    between texts belong to marks that merge with nothing.
    """
    n = len(hashes) + len(offsets)
    marks = offsets + np.arange(len(offsets))
    word = np.ones(n, bool)
    word[marks] = False
    symbol = np.zeros(n, np.uint64)
    symbol[word] = hashes
    lo = np.arange(n, dtype=np.int64)
    hi = lo + 1
    size = np.ones(n, np.int64)
    free = word
    for step in range(_ROUNDS):
        if step % 3 == 0:
            same = free[1:] & free[:-1] & (symbol[1:] == symbol[:-1])
            first = np.flatnonzero(np.concatenate(([True], ~same)))
            last = np.concatenate((first[1:], [len(symbol)])) - 1
            many = (last - first + 1).astype(np.uint64)
            own = free[first]
            # a run ends where another symbol stands, so both neighbours decide it
            lo, hi = (np.where(own, lo[np.maximum(first - 1, 0)], lo[first]),
                      np.where(own, hi[np.minimum(last + 1, len(symbol) - 1)], hi[last]))
            size = np.add.reduceat(size, first)
            symbol = np.where(many > 1, W.mix(symbol[first] * _K + many), symbol[first])
            free = own & (size < grown)
        right = (W.mix(symbol + np.uint64(step + 1)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(free[:-1] & free[1:] & ~right[:-1] & right[1:])
        alone = free.copy()
        alone[pair] = alone[pair + 1] = False
        alone[0] = alone[-1] = False
        a, b = np.flatnonzero(alone & ~right), np.flatnonzero(alone & right)
        next_hi, next_lo = np.maximum(hi[a], hi[a + 1]), np.minimum(lo[b], lo[b - 1])
        hi[a], lo[b] = next_hi, next_lo
        symbol[pair] = W.mix(W.mix(symbol[pair]) * _K + symbol[pair + 1])
        size[pair] += size[pair + 1]
        lo[pair] = np.minimum(lo[pair], lo[pair + 1])
        hi[pair] = np.maximum(hi[pair], hi[pair + 1])
        stay = np.ones(len(symbol), bool)
        stay[pair + 1] = False
        symbol, lo, hi, size, free = symbol[stay], lo[stay], hi[stay], size[stay], free[stay]
        free = free & (size < grown)
    full = size >= grown
    return symbol[full], lo[full], hi[full]


def _positions(offsets: np.ndarray) -> np.ndarray:
    """The position that ``parse`` gives each word."""
    return np.arange(offsets[-1]) + W.owner(offsets) + 1


def _covered(lo: np.ndarray, hi: np.ndarray, width: int, size: int) -> np.ndarray:
    """For each position, how many of the symbols are decided inside the window that starts there."""
    change = np.bincount(np.maximum(hi - width, 0), minlength=size + 1) - np.bincount(lo + 1, minlength=size + 1)
    return np.cumsum(change[:size])


def _window_hashes(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """96 bits of hash for the ``width`` words from each place on; the last places are not filled."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(W.mix(hashes + _K))))
    check = np.zeros(len(hashes), np.uint64)
    whole = max(0, len(hashes) - width + 1)
    check[:whole] = W.mix(total[width:width + whole] - total[:whole])
    out, at, power, step = np.full(len(hashes), np.uint64(width)), 0, hashes, 1
    while step <= width:
        if width & step:
            out[:len(out) - at] = W.mix(out[:len(out) - at] * _K + power[at:])
            at += step
        doubled = power.copy()
        doubled[:len(power) - step] = W.mix(power[:len(power) - step] * _K + power[step:])
        power, step = doubled, step * 2
    return out.view(np.int64), (check >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _rows(ids: np.ndarray, keys: np.ndarray, checks: np.ndarray | None) -> pa.RecordBatch:
    """Distinct (id, key, check) rows; no check for symbols."""
    if len(keys):
        order = np.lexsort((keys, ids))
        ids, keys = ids[order], keys[order]
        new = np.concatenate(([True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])))
        ids, keys, checks = ids[new], keys[new], None if checks is None else checks[order][new]
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys), pa.nulls(len(ids), pa.int32()) if checks is None
                                       else pa.array(checks)], names=["id", "key", "check"])


def _prints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A hash of each text's whole sequence of words."""
    for batch in batches:
        for c in W.chunks(batch.column(1)):
            hashes = W.word_hashes(c)
            n = np.diff(c.word_offsets)
            place = (np.arange(len(hashes)) - np.repeat(c.word_offsets[:-1], n)).astype(np.uint64)
            a, b = (W.slice_sums(W.mix(hashes ^ W.mix(place + np.uint64(s))), c.word_offsets).view(np.int64) for s in (1, 2**40))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(c.first, c.n), pa.array(a), pa.array(b)],
                                             names=["id", "a", "b"]).filter(pa.array(n >= width))


def _symbols(batches: Iterator[pa.RecordBatch], width: int, grown: int) -> Iterator[pa.RecordBatch]:
    """The symbols of each text, and the windows in which none is decided."""
    for batch in batches:
        for c in W.chunks(batch.column(1)):
            hashes, offsets = W.word_hashes(c), c.word_offsets
            ids = batch.column(0).slice(c.first, c.n).to_numpy(zero_copy_only=False)
            symbol, lo, hi = parse(hashes, offsets, grown)
            sure = hi - lo <= width
            symbol, lo, hi = symbol[sure], lo[sure], hi[sure]
            text = np.searchsorted(offsets + np.arange(len(offsets)), lo, "right") - 1
            yield _rows(ids[text], symbol.view(np.int64), None)
            bare = np.flatnonzero((_covered(lo, hi, width, len(hashes) + len(offsets))[_positions(offsets)] == 0)
                                  & (offsets[1:][W.owner(offsets)] - np.arange(len(hashes)) >= width))
            if len(bare):
                key, check = _window_hashes(hashes, width)
                yield _rows(ids[W.owner(offsets)[bare]], key[bare], check[bare])


def _windows(batches: Iterator[pa.RecordBatch], width: int, grown: int) -> Iterator[pa.RecordBatch]:
    """The windows that hold symbols, all of them shared with other documents."""
    for batch in batches:
        for c in W.chunks(batch["text"]):
            hashes, offsets = W.word_hashes(c), c.word_offsets
            ids = batch["id"].slice(c.first, c.n).to_numpy(zero_copy_only=False)
            shared = batch["keys"].slice(c.first, c.n)
            many = np.diff(shared.offsets.to_numpy())
            values = shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            symbol, lo, hi = parse(hashes, offsets, grown)
            sure = hi - lo <= width
            symbol, lo, hi = symbol[sure], lo[sure], hi[sure]
            text = np.searchsorted(offsets + np.arange(len(offsets)), lo, "right") - 1
            own = np.isin(W.mix(symbol + text.astype(np.uint64)),
                          W.mix(values + np.repeat(np.arange(c.n), many).astype(np.uint64)))
            size = len(hashes) + len(offsets)
            at = _positions(offsets)
            good = np.flatnonzero((_covered(lo, hi, width, size)[at] > 0) & (_covered(lo[~own], hi[~own], width, size)[at] == 0)
                                  & (offsets[1:][W.owner(offsets)] - np.arange(len(hashes)) >= width))
            if len(good):
                key, check = _window_hashes(hashes, width)
                yield _rows(ids[W.owner(offsets)[good]], key[good], check[good])


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Drop the words that the named windows cover."""
    for batch in batches:
        texts, words, removed = [], [], []
        for c in W.chunks(batch["text"]):
            gone, copy = batch["keys"].slice(c.first, c.n), batch["copy"].slice(c.first, c.n)
            key = _window_hashes(W.word_hashes(c), width)[0] if gone.null_count < c.n else None
            data = c.data.tobytes()
            for i in range(c.n):
                own = data[c.offsets[i]:c.offsets[i + 1]].split()
                n = len(own)
                if copy[i].is_valid:
                    own = []
                elif gone[i].is_valid:
                    a, b = c.word_offsets[i], c.word_offsets[i + 1]
                    hit = np.flatnonzero(np.isin(key[a:b - width + 1], gone[i].values.to_numpy()))
                    change = np.bincount(hit, minlength=n + 1) - np.bincount(hit + width, minlength=n + 1)
                    own = [own[k] for k in np.flatnonzero(np.cumsum(change[:n]) == 0)]
                texts.append(b" ".join(own))
                words.append(n)
                removed.append(n - len(own))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()),
                                          pa.array(removed, pa.int64())], names=["id", "text", "n_words", "n_removed"])


def drop_repeats(docs: DataFrame, width: int = 50, grown: int = 8, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Remove every word inside a run of ``width`` words that a document with a smaller id also has.

    Returns one row per input row: ``id``, ``text`` (the kept words joined by
    one space), ``n_words`` and ``n_removed``.  Null, empty and blank texts have
    no words.  Runs are judged on the input, never on what is left.  An id names
    one text: rows that repeat it are not copies of each other and lose the same
    words.  Rows without an id lose nothing and take nothing from others.
    ``grown`` is the length in words from which a symbol is compared across
    documents; it changes the work, never the result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    named = texts.where("id is not null")
    # whole texts that repeat need no parsing: all but the first copy go
    prints = stored(named.mapInArrow(lambda b: _prints(b, width), "id long, a long, b long"), "repeats")
    firsts = prints.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = stored(prints.join(firsts, ["a", "b"]).where("id > first").select("id").distinct()
                    .withColumn("copy", F.lit(True)), "repeats")
    rows = "id long, key long, check int"
    parsed = stored(lookup(named, copies.select("id"), "id", "left_anti").mapInArrow(lambda b: _symbols(b, width, grown), rows), "repeats")
    symbols = parsed.where("check is null").select("id", "key")
    shared = symbols.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key")
    keys = stored(symbols.join(shared, "key").groupBy("id").agg(F.collect_list("key").alias("keys")), "repeats")
    windows = stored(lookup(named, keys, "id", "inner").mapInArrow(lambda b: _windows(b, width, grown), rows)
                     .unionByName(parsed.where("check is not null")), "repeats")
    first = windows.groupBy("key", "check").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    gone = stored(windows.join(first, ["key", "check"]).where("id > first").groupBy("id").agg(F.collect_list("key").alias("keys"))
                  .unionByName(copies, allowMissingColumns=True), "repeats")
    return lookup(texts, gone, "id").mapInArrow(lambda b: _cut(b, width), "id long, text string, n_words long, n_removed long")
