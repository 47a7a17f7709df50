"""Helpers that several operators share: stored intermediate tables, graph components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.session import fresh_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared work folder and read it back.

    This cuts the lineage: losing an executor later costs no recomputation of
    what came before, and a table that several steps use is made once.
    """
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the marks that ``lookup`` sends to every task: 8 bytes for each 64 of them.
MARK_BITS = 1 << 23


def lookup(docs: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join documents with what a table says of some of them, moving only those.

    ``how`` is ``left``, ``inner`` or ``left_anti``.  The table's keys set bits
    in marks of a fixed size, which are broadcast.  A document without its bit
    has no row in the table, so its text stays where it is; the others are
    shuffled and joined exactly.  Where keys outnumber the bits, more documents
    are shuffled than need be, with the same result.
    """
    own = "_" * (1 + max(map(len, [*docs.columns, *table.columns])))  # longer than any name in use
    word, bits, inside = own + "word", own + "bits", own + "in"
    spot = F.pmod(F.col(key), F.lit(MARK_BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod({key}, {MARK_BITS}) % 64 as int))")
    marks = (table.where(F.col(key).isNotNull()).groupBy(F.floor(spot / 64).alias(word)).agg(F.bit_or(bit).alias(bits)))
    marked = docs.withColumn(word, F.floor(spot / 64)).join(F.broadcast(marks), word, "left").withColumn(
        inside, F.coalesce(F.col(bits).bitwiseAND(bit) != 0, F.lit(False)))
    moved = marked.where(F.col(inside)).drop(word, bits, inside).join(table, key, how)
    if how == "inner":
        return moved
    return moved.unionByName(marked.where(~F.col(inside)).drop(word, bits, inside), allowMissingColumns=True)


def components(edges: DataFrame, purpose: str = "components") -> DataFrame:
    """Connected components of links ``(a, b)``: one row ``(node, component)`` per node.

    ``component`` is the smallest node reachable.  Alternating large-star and
    small-star steps turn every component into a star around its smallest node
    in a logarithmic number of rounds; each round is two aggregations with
    partial sums and two joins, so a node with very many links is spread over
    tasks and nothing is gathered on the driver but a checksum.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), purpose)
    seen = None
    while True:
        checksum = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if checksum == seen or not checksum[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = checksum
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # a node's smallest neighbour may also come from a link that only the smaller end listed
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), purpose)
