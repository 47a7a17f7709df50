"""Key lookups between a fact table and reference tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_with_keys(df: DataFrame, keys: DataFrame, on: Column | str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` with at least one counterpart in ``keys`` (each row once).

    A left-semi join; NULL keys match nothing.
    """
    return df.join(keys, on=on, how="left_semi")


def rows_without_keys(df: DataFrame, keys: DataFrame, on: Column | str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no counterpart in ``keys``; a NULL key never matches.

    A left-anti join.  Spark's planner broadcasts the key side when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    adaptive execution re-plans from measured sizes; otherwise both sides
    shuffle on the key.
    """
    return df.join(keys, on=on, how="left_anti")


def lookup(df: DataFrame, table: DataFrame, left_keys: Sequence[str],
           right_keys: Sequence[str], prefix: str, columns: Sequence[str]) -> DataFrame:
    """Left-join ``table`` onto ``df``; a key that it holds several times repeats the row.

    The looked-up columns come back as ``prefix + name`` plus a boolean
    ``prefix + 'found'``, so a hit is told apart from a hit whose values are
    NULL.

    Rows with a NULL key cannot match, but a hash shuffle would send all of
    them to one reducer.  The join therefore carries a salt: 0 for keyed
    rows (and for every row of ``table``), a deterministic hash bucket for
    rows with a NULL key, which spreads them over the session's
    shuffle partitions without changing any result.
    """
    salt = f"{prefix}salt"
    right = table.select(
        *[F.col(r).alias(f"{prefix}k{i}") for i, r in enumerate(right_keys)],
        *[F.col(c).alias(prefix + c) for c in columns],
        F.lit(True).alias(prefix + "found"),
        F.lit(0).alias(f"{salt}_r"))
    spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    has_null = None
    for lk in left_keys:
        null = F.col(lk).isNull()
        has_null = null if has_null is None else has_null | null
    left = df.withColumn(salt, F.when(has_null, F.pmod(F.xxhash64(*df.columns), F.lit(spread)).cast("int") + 1)
                         .otherwise(F.lit(0)))
    cond = F.col(salt) == F.col(f"{salt}_r")
    for i, lk in enumerate(left_keys):
        cond = cond & (F.col(lk) == F.col(f"{prefix}k{i}"))
    joined = left.join(right, on=cond, how="left")
    return (joined.drop(salt, f"{salt}_r", *[f"{prefix}k{i}" for i in range(len(right_keys))])
            .withColumn(prefix + "found", F.coalesce(F.col(prefix + "found"), F.lit(False))))
