"""How filters interact: what each removes, and for whom, in every order they can be applied in.

Texts are read once, to a bit mask of the filters that each document fails.
Documents that agree in mask, part and labels count as one cell, so what follows
has at most 128 cells a part, however many documents there are.  A recursive
query then extends every prefix of filters by each unused letter; joined with the
cells, each level of the recursion gives the figures of one more step.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.stages import stored
from settlekit.session import ship_package

#: What a document fails: few words, repeated words, many capitals, a special sign, a copy of an earlier text.
FILTERS = "ABCDE"
_CAPITALS = bytes(range(65, 91))
_SIGNS = b"#$%&*|"
_CELL = ("part", "mask", "good", "toxic")


def failures(text: bytes, min_words: int = 100, min_distinct: int = 80, max_capitals: int = 10) -> int:
    """Bits 0 to 3: which of the first four filters a text fails."""
    words = text.split()  # on bytes: ASCII white space only
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < min_words) | (100 * len(set(words)) < min_distinct * len(words)) << 1
            | (100 * capitals > max_capitals * len(text.decode("utf-8"))) << 2
            | (len(text.translate(None, _SIGNS)) < len(text)) << 3)


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = [failures(text.as_py() or b"") for text in batch.column(1).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(masks, pa.int32())], names=["rest", "mask"])


def cells(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          part_column: str = "lang") -> DataFrame:
    """Documents counted by ``part``, ``mask``, ``good`` and ``toxic``.

    Of rows with equal texts those with the smallest id pass the last filter.  A
    null text counts as empty, a null part as the empty string, and a missing
    label as 0.  Rows without an id count as later than all others.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    given = docs.select(
        F.struct(F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                 F.sha2(text, 256).alias("digest")).alias("rest"), text.alias("text"))
    masks = given.mapInArrow(_masks, given.select("rest").schema.add("mask", "integer")).select("rest.*", "mask")
    marked = labels.groupBy(F.col(id_column).cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = stored(masks.join(marked, "id", "left").select(
        "id", "digest", "part", "mask", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))), "audit")
    # the first holder of each text is taken out of the copies by its id, so a common text meets no join
    first = rows.groupBy("digest").agg(F.min("id").alias("id"))
    copy = 1 << FILTERS.index("E")
    passing = rows.join(first, ["id", "digest"]).select(*_CELL, F.lit(1).alias("n"))
    every = rows.withColumn("mask", F.col("mask") + copy).select(*_CELL, F.lit(1).alias("n"))
    taken = passing.withColumns({"mask": F.col("mask") + copy, "n": -F.col("n")})
    return every.unionByName(taken).unionByName(passing).groupBy(*_CELL).agg(F.sum("n").alias("n"))


def audit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          part_column: str = "lang") -> DataFrame:
    """Figures of every step of every order of the five filters, for each part of the documents.

    Returns ``part``, ``filter_order``, ``step`` (from 1; its filter is that
    letter) and counts of the part's documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter but went before),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost``
    (removed here with that label) and ``shapley`` (all that its filter removes,
    summed over the 120 orders).  For odd rows see ``cells``; a table without
    rows gives none.
    """
    return docs.sparkSession.sql(_STEPS, cells=cells(docs, labels, id_column, text_column, part_column))


#: A recursion over prefixes of orders and the 32 masks, then the cells of each mask.
_STEPS = """
WITH RECURSIVE filters(letter, bit) AS (
  VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)
),
steps(prefix, step, bit, applied, mask, before) AS (
  SELECT '', 0, 0, 0, mask, false FROM (SELECT explode(sequence(0, 31)) AS mask)
  UNION ALL
  SELECT concat(s.prefix, f.letter), s.step + 1, f.bit, s.applied | f.bit, s.mask, s.mask & s.applied <> 0
  FROM steps s JOIN filters f ON s.applied & f.bit = 0
),
metrics AS (
  SELECT c.part, s.prefix, s.step, s.bit,
    sum(if(s.mask & s.applied = 0, c.n, 0)) AS kept,
    sum(if(NOT s.before AND s.mask & s.bit <> 0, c.n, 0)) AS removed,
    sum(if(s.before AND s.mask & s.bit <> 0, c.n, 0)) AS redundant,
    sum(if(s.mask = s.bit, c.n, 0)) AS unique_fails,
    sum(if(NOT s.before AND s.mask & s.bit <> 0, c.n * c.good, 0)) AS good_lost,
    sum(if(NOT s.before AND s.mask & s.bit <> 0, c.n * c.toxic, 0)) AS toxic_lost
  FROM {cells} c JOIN steps s ON c.mask = s.mask
  WHERE s.step > 0
  GROUP BY c.part, s.prefix, s.step, s.bit
),
orders AS (
  SELECT prefix AS filter_order, explode(sequence(1, 5)) AS step FROM steps WHERE step = 5 AND mask = 0
)
SELECT m.part, o.filter_order, o.step, m.kept, m.removed, m.redundant, m.unique_fails, m.good_lost, m.toxic_lost,
  sum(m.removed) OVER (PARTITION BY m.part, m.bit) AS shapley
FROM orders o JOIN metrics m ON m.prefix = left(o.filter_order, o.step)
"""
