"""Packing tokenised documents into as few training sequences as possible.

Only the number of pieces of each length matters for the plan, so a table of at
most ``capacity`` counts stands for a corpus of any size.  On it Martello and
Toth's dominance criterion fixes small sets of lengths that fill a sequence at
least as well as any alternative; equal cases are fixed all at once.  What is
left is packed best-fit, longest first.  Spark then numbers the pieces of each
length and looks up the place that the plan has for each number.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.llm.stages import stored
from settlekit.llm.tokens import loaded
from settlekit.session import ship_package

#: Pieces that are numbered together in one task, about.
NUMBERED = 20_000


class _Plan:
    """Places for pieces: (length, first number, how many, first sequence, offset)."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64).copy()
        self.used = np.zeros(len(counts), np.int64)
        self.sequences = 0
        self.places: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, many: int, sequence: int, offset: int) -> None:
        self.places.append((length, int(self.used[length]), many, sequence, offset))
        self.used[length] += many
        self.left[length] -= many

    def fix(self, lengths: list[int], times: int) -> None:
        """Fill ``times`` new sequences with these lengths each."""
        offset = 0
        for length in lengths:
            self.put(length, times, self.sequences, offset)
            offset += length
        self.sequences += times

    def reduce(self) -> None:
        """Fix sets that dominate every other way to fill a sequence around their longest piece."""
        again = True
        while again:
            again = False
            for length in range(self.capacity, 0, -1):
                while self.left[length]:
                    found = self._dominating(length)
                    if found is None:
                        break
                    same = found.count(length)
                    self.fix(found, int(min(self.left[p] // found.count(p) for p in set(found))) if same else 0)
                    again = True

    def _dominating(self, length: int) -> list[int] | None:
        room = self.capacity - length
        self.left[length] -= 1
        fit = np.flatnonzero(self.left[1:room + 1]) + 1
        self.left[length] += 1
        if not len(fit):
            return [length]
        best, least = int(fit[-1]), int(fit[0])
        if best == room:
            return [length, best]  # full
        if self.left[least] > 1 + (least == length):
            second = least
        else:
            second = int(fit[1]) if len(fit) > 1 else room
        if least + second > room:
            return [length, best]  # only one more piece fits, and this is the longest
        if 3 * least > room:  # two at most fit; the fullest pair may still be no longer than the best single one
            below = np.zeros(room + 1, np.int64)
            below[fit] = fit
            partner = np.maximum.accumulate(below)[room - fit]
            if (fit + partner)[partner > 0].max(initial=0) <= best:
                return [length, best]
        return None

    def best_fit(self) -> None:
        """Pack what is left, longest first, each into the fullest sequence with room."""
        room: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        is_open = np.zeros(self.capacity + 1, bool)
        for length in range(self.capacity, 0, -1):
            while many := int(self.left[length]):
                ahead = is_open[length:]
                first = int(ahead.argmax())
                if ahead[first]:
                    space = length + first
                    sequence, have = room[space].pop()
                    taken = min(many, have)
                    if have > taken:
                        room[space].append((sequence + taken, have - taken))
                    is_open[space] = bool(room[space])
                    self.put(length, taken, sequence, self.capacity - space)
                else:
                    space = self.capacity
                    each = min(many, self.capacity // length)
                    taken, sequence = many // each, self.sequences
                    for i in range(each):
                        self.put(length, taken, sequence, i * length)
                    self.sequences += taken
                    space -= (each - 1) * length
                room[space - length].append((sequence, taken))
                is_open[space - length] = space > length


def plan(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Where to put pieces, given how many there are of each length up to the capacity.

    Returns rows (length, first number, how many, first sequence, offset) sorted
    by length and number, and the number of sequences: piece ``first + i`` of a
    length goes to sequence ``first sequence + i`` at the offset.
    """
    own = _Plan(counts)
    own.reduce()
    own.best_fit()
    places = np.array(own.places, np.int64).reshape(-1, 5)
    return places[np.lexsort((places[:, 1], places[:, 0]))], own.sequences


def _pieces(batches: Iterator[pa.RecordBatch], definition, capacity: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    tokenizer, end = loaded(definition.value), end_id.to_bytes(4, "little")
    for batch in batches:
        rows = []
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            ids = tokenizer.ids(text.as_py() or b"") + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[at:at + 4 * capacity]
                rows.append((i, piece, at // 4, len(own) // 4, zlib.crc32(own), own if with_ids else None))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         names=["id", "piece", "start", "length", "ids_crc32", "ids"])


def _place(batches: Iterator[pa.RecordBatch], places) -> Iterator[pa.RecordBatch]:
    table = places.value
    keys = (table[:, 0] << 48) + table[:, 1]
    for batch in batches:
        number = batch["number"].to_numpy()
        at = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + number, "right") - 1
        rest = [n for n in batch.schema.names if n != "number"]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in rest), pa.array(table[at, 3] + number - table[at, 1]),
                                          pa.array(table[at, 4])], names=[*rest, "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1, with_ids: bool = False,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole documents and give each a place in a sequence of ``capacity`` tokens.

    ``tokenizer`` is a ``tokenizers`` JSON file, by default the word tokenizer in
    the folder that TOKENIZER_DIR names.  A document is its ids followed by
    ``end_id``; null and empty texts are that id alone.  Only longer documents
    are cut, into pieces of ``capacity`` tokens and a last shorter one.  Returns
    one row per piece: ``id``, ``piece`` (from 0), ``start`` (its document's ids
    before it), ``length``, ``ids_crc32`` and, with ``with_ids``, ``ids`` (both of
    little-endian unsigned 32-bit ids), ``sequence_id`` and ``offset``.  Pieces
    fill a sequence from 0 without gaps.  Every input row is packed, also rows
    that repeat an id or have none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = stored(texts.mapInArrow(
        lambda b: _pieces(b, definition, capacity, end_id, with_ids),
        "id long, piece int, start long, length long, ids_crc32 long, ids binary"), "packing")
    if not with_ids:
        pieces = pieces.drop("ids")
    lengths = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for row in lengths:
        counts[row.length] = row.n
    places = spark.sparkContext.broadcast(plan(counts)[0])
    # a length that very many pieces have is numbered in several groups
    groups = max(1, -(-int(counts.sum()) // NUMBERED))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    before = (dealt.groupBy("length", "_group").agg(F.count("*").alias("n"))
              .withColumn("_before", F.sum("n").over(Window.partitionBy("length").orderBy("_group")) - F.col("n")).drop("n"))
    order = Window.partitionBy("length", "_group").orderBy("id", "piece", "ids_crc32")
    numbered = (dealt.withColumn("_number", F.row_number().over(order)).join(before, ["length", "_group"])
                .select(*pieces.columns, (F.col("_before") + F.col("_number") - 1).alias("number")))
    schema = numbered.drop("number").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(lambda b: _place(b, places), schema)
