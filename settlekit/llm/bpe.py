"""Byte pair encoding with a segment tree over the ranks of adjacent pairs.

A piece of text starts as one symbol per byte.  The leaves of the tree hold the
merge rank of each symbol with its right neighbour, and every inner node the
smallest of its children, so the top names the leftmost pair of the lowest
rank.  Merging it changes three leaves and the path above each: a piece of n
bytes takes O(n log n) steps, however long it is.  Nodes have many children,
so most words need no inner node.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.tokens import WordTokenizer, packed
from settlekit.session import ship_package

_NONE = 1 << 62
_PLACE = (1 << 32) - 1
#: Children of a node.
_WIDE = 16


class PairMerger(WordTokenizer):
    """Token ids of texts, merged here by the ranks of a ``tokenizers`` BPE file, and texts of token ids."""

    remembered = 200_000  # fewer, as a task that encodes and decodes has two workers, and both may have encoded before

    def __init__(self, definition: str):
        super().__init__(definition)
        parts = json.loads(definition)
        model = parts["model"]
        unsupported = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(f"not a plain byte pair encoding: {model['type']} {' '.join(unsupported)}")
        self._vocabulary = vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._ranks = {(vocabulary[a], vocabulary[b]): rank << 32 for rank, (a, b) in enumerate(pairs)}
        self._made = [vocabulary[a + b] for a, b in pairs]
        added = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        self._added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self._added_ids = added
        tokens = vocabulary | added
        self._texts = [b""] * (max(tokens.values(), default=-1) + 1)
        for token, i in tokens.items():
            self._texts[i] = token.encode()
        self._joined = parts.get("decoder") is None

    def merged(self, piece: str) -> list[int]:
        # one empty place at either end, so every symbol has neighbours
        symbols = [-1, *map(self._vocabulary.__getitem__, piece[:-1]), self._vocabulary[piece[-1] + self._suffix], -1]
        n, ranks, made = len(symbols), self._ranks.get, self._made
        leaves = [ranks(pair, _NONE) | i for i, pair in enumerate(pairwise(symbols))]
        levels = [leaves]
        while len(top := levels[-1]) > _WIDE:
            levels.append([min(top[i:i + _WIDE]) for i in range(0, len(top), _WIDE)])
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while (lowest := min(top)) < _NONE:
            at = lowest & _PLACE
            gone, left = after[at], before[at]
            right = after[at] = after[gone]
            before[right] = at
            own = symbols[at] = made[lowest >> 32]
            symbols[gone] = -1
            leaves[gone] = _NONE
            leaves[at] = ranks((own, symbols[right]), _NONE) | at
            leaves[left] = ranks((symbols[left], own), _NONE) | left
            if top is leaves:
                continue
            for node in (gone, at, left):
                for below, level in pairwise(levels):
                    node //= _WIDE
                    lowest = min(below[node * _WIDE:(node + 1) * _WIDE])
                    if level[node] == lowest:
                        break
                    level[node] = lowest
        return [s for s in symbols if s >= 0]

    def special(self, text: str) -> bytes:
        parts, at = [], 0
        for match in self._added.finditer(text):
            parts += [self._apart(text[at:match.start()]), packed([self._added_ids[match[0]]])]
            at = match.end()
        return b"".join([*parts, self._apart(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The text of ids, added tokens included."""
        own = np.frombuffer(ids, "<u4").tolist()
        if self._joined:
            return b" ".join(map(self._texts.__getitem__, own)).decode()
        return self._whole.decode(own, skip_special_tokens=False)


_LOADED: dict[str, PairMerger] = {}


def _loaded(definition: str) -> PairMerger:
    if definition not in _LOADED:
        _LOADED[definition] = PairMerger(definition)
    return _LOADED[definition]


def _small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time: texts, ids and what is made of them are in memory together."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _encode(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    merger = _loaded(definition.value)
    for batch in _small(batches):
        ids = [merger.ids(text.as_py() or b"") for text in batch.column(1).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["rest", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    merger = _loaded(definition.value)
    for batch in _small(batches):
        texts = [merger.decode(ids.as_py() or b"") for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["rest", "decoded"])


def _mapped(df: DataFrame, column: str, out: str, kind: str, run, tokenizer: str | None,
            keep: Sequence[str] | None) -> DataFrame:
    spark = df.sparkSession
    ship_package(spark)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    kept = [c for c in (df.columns if keep is None else keep) if c != out]
    given = df.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("rest"), F.col(f"`{column}`").alias("own"))
    done = given.mapInArrow(lambda batches: run(batches, definition), given.select("rest").schema.add(out, kind))
    return done.select(*(F.col(f"rest.`{c}`") for c in kept), out)


def encode(docs: DataFrame, tokenizer: str | None = None, text_column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is a ``tokenizers`` JSON file with a plain BPE model, by default
    the word tokenizer in the folder that TOKENIZER_DIR names.  Nothing is cut or
    padded, and no special token is added; those that stand in a text get their
    own ids.  Null and empty texts have no ids.  All rows are kept, and all columns
    or those that ``keep`` names; a column named ``ids`` is replaced.
    """
    return _mapped(docs, text_column, "ids", "binary", _encode, tokenizer, keep)


def decode(encoded: DataFrame, tokenizer: str | None = None, ids_column: str = "ids", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text that the ids stand for; no ids give an empty text.

    A tokenizer that drops white space gives its tokens joined by one space.
    All rows are kept, and all columns or those that ``keep`` names; a column
    named ``decoded`` is replaced.
    """
    return _mapped(encoded, ids_column, "decoded", "string", _decode, tokenizer, keep)
