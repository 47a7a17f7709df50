"""Removal of lines that many documents share: menus, notices, licence lines.

Every line is reduced to a normalised key and hashed; documents are counted per
hash, and a line over the threshold goes from every document but one.  What is
shuffled per line is a hash and an id, never the line; texts move once, to meet
the hashes that they lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.stages import lookup, stored
from settlekit.session import ship_package

#: A line with more than this part of all lines' rows is not shuffled by its key.
_SPREAD = 10_000


def _key(line: bytes, min_chars: int) -> bytes | None:
    """The line's 16-byte hash, or None when its key is too short to count."""
    line = line.strip().lower()  # on bytes: ASCII white space and A-Z only
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _line_keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            own = {_key(line, min_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
            ids += [i] * len(own)
            keys += own
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["id", "key"])


def _without(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, before, dropped = [], [], []
        for text, gone in zip(batch["text"].cast(pa.binary()), batch["gone"], strict=True):
            raw = text.as_py()
            lines = (raw or b"").split(b"\n")
            kept = lines
            if gone.is_valid:
                away = set(gone.as_py())
                kept = [line for line in lines if _key(line, min_chars) not in away]
            before.append(len(lines))
            dropped.append(len(lines) - len(kept))
            texts.append(raw if len(kept) == len(lines) else b"\n".join(kept))
        rest = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("text", "gone")]
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
            names=[*(n for n in batch.schema.names if n not in ("text", "gone")), "text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20,
                      id_column: str = "doc_id", text_column: str = "text", with_counts: bool = True) -> DataFrame:
    """Remove lines that at least ``min_documents`` documents hold, but from the largest id.

    A line's key is the line without outer ASCII white space and with A-Z in
    lower case; keys under ``min_chars`` characters never count.  Every line
    with a shared key goes, repeats within a document included; other lines
    keep their order and text.  Returns the input's columns with the new text,
    plus ``n_lines`` (before) and ``n_dropped`` in place of columns so named;
    without ``with_counts`` the input's columns alone.  Null and empty texts have one
    empty line and stay as they are; a text that loses every line becomes empty.
    Rows that repeat an id count as one document and lose the same lines; rows
    without an id lose nothing.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    keys = stored(texts.where("id is not null").mapInArrow(lambda b: _line_keys(b, min_chars), "id long, key binary"), "lines")
    shared = stored(keys.groupBy("key").agg(F.countDistinct("id").alias("n"), F.max("id").alias("keeper"))
                    .where(F.col("n") >= min_documents), "lines")
    # lines in a large share of all rows meet their documents where these are; there are at most _SPREAD of them
    hot = F.broadcast(shared.where(F.col("n") * _SPREAD >= keys.count()))
    held = keys.join(hot, "key").unionByName(keys.join(hot, "key", "left_anti").join(shared, "key"))
    gone = held.where("id < keeper").groupBy("id").agg(F.collect_set("key").alias("gone"))
    rest = [c for c in docs.columns if c != text_column]
    packed = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"),
                         F.struct(*(F.col(c) for c in rest)).alias("rest"))
    schema = packed.select("id", "rest").schema.add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    done = lookup(packed, stored(gone, "lines"), "id").mapInArrow(lambda b: _without(b, min_chars), schema)
    counts = ["n_lines", "n_dropped"] if with_counts else []
    return done.select(*(F.col("text").alias(c) if c == text_column else F.col(f"rest.`{c}`") for c in docs.columns if c not in counts),
                       *counts)
