"""Runs of equal values in an ordered history, however long one key's history is."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.session import fresh_path

#: ``monotonically_increasing_id`` keeps the row's place in its partition in this many low bits.
_PLACE_BITS = 33


def in_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                then: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Sort a whole table over all tasks and number its rows: ``seq`` rises along ``keys`` and ``order``.

    ``then`` works on the sorted rows before they are stored, row by row, so
    columns that only serve the order need not be kept.  ``block`` names the
    stretch of the table that one task sorted; a key with many rows has several.
    """
    ranged = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    numbered = then(ranged).withColumn("seq", F.monotonically_increasing_id())
    numbered = numbered.withColumn("block", F.shiftright("seq", _PLACE_BITS))
    # stored, as a later run of a task may number its rows anew
    path = fresh_path(df.sparkSession, "sequences")
    numbered.write.parquet(path)
    return df.sparkSession.read.schema(numbered.schema).parquet(path)


def equal_spans(rows: DataFrame, keys: Sequence[str], value: str, at: str, same: Callable = lambda v: v) -> DataFrame:
    """Spans of equal values per key in rows from :func:`in_sequence`.

    Returns ``keys``, ``span_no`` (from 1), the span's first ``value``, and
    ``valid_from`` and ``valid_to``: ``at`` of its first row and of the next
    span's first row, NULL for a key's last span.  Values are equal when ``same``
    of them is; two NULLs are.

    Spans are found per block first.  Only the first and the last key of a block
    can go on in another one, so what blocks tell each other are two rows for
    each of them, whatever the table's size.
    """
    slim = rows.select(F.struct(*keys).alias("key"), "block", "seq", F.col(value).alias("value"),
                       same(F.col(value)).alias("state"), F.struct(F.col(at).alias("at")).alias("since"))
    along = Window.partitionBy("block", "key").orderBy("seq")
    marked = slim.select("*", F.lag("seq").over(along).isNull().alias("opens"),
                         F.col("state").eqNullSafe(F.lag("state").over(along)).alias("goes_on"))
    starts = marked.where(F.col("opens") | ~F.col("goes_on")).select(
        "*", F.row_number().over(along).alias("no"), F.lead("since").over(along).alias("next"))

    ends = slim.groupBy("block").agg(F.array_distinct(F.array(F.min("key"), F.max("key"))).alias("keys"))
    edges = ends.select("block", F.explode("keys").alias("key"))
    here = F.col("s.block") == F.col("e.block")
    same_key = F.col("s.key").eqNullSafe(F.col("e.key"))
    pieces = (starts.alias("s").join(F.broadcast(edges).alias("e"), here & same_key, "left_semi").groupBy("block", "key")
              .agg(F.count("*").alias("n"), F.min_by(F.struct("state", "since", "next"), "seq").alias("head"),
                   F.max_by(F.struct("state"), "seq").alias("tail")))
    blocks = Window.partitionBy("key").orderBy("block")
    earlier = F.lag("tail").over(blocks)
    pieces = pieces.withColumn("continues", earlier.isNotNull() & earlier["state"].eqNullSafe(F.col("head.state")))
    own = F.col("n") - F.col("continues").cast("int")
    opening = F.when(F.col("continues"), F.col("head.next")).otherwise(F.col("head.since"))
    carried = pieces.select(
        "block", "key", "continues", (F.sum(own).over(blocks) - F.col("n")).alias("before"),
        F.first(opening, ignorenulls=True).over(blocks.rowsBetween(1, Window.unboundedFollowing)).alias("after"))

    whole = starts.alias("s").join(F.broadcast(carried).alias("e"), here & same_key, "left")
    return whole.where(~(F.col("opens") & F.coalesce("continues", F.lit(False)))).select(
        "s.key.*", (F.col("no") + F.coalesce("before", F.lit(0))).cast("int").alias("span_no"), F.col("value").alias(value),
        F.col("since.at").alias("valid_from"), F.coalesce("next", "after")["at"].alias("valid_to"))
