"""Skew-safe grouped counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_with_distinct(df: DataFrame, keys: Sequence[str], distinct: str, *,
                        rows_as: str | None = None, distinct_as: str,
                        sums: dict[str, str] | None = None) -> DataFrame:
    """Per group: row count, distinct count of one column, and sums.

    ``countDistinct`` sends every distinct value of a group to one reducer,
    so a group holding a large share of the rows becomes one huge task.
    Here the rows are first reduced per (group, value), which shuffles on a
    key that includes the value and so spreads a hot group, and then
    counted per group with ordinary map-side-combined aggregates.  NULL
    values are not counted as distinct, as with ``countDistinct``.

    ``sums`` maps an output name to a column to add up (NULL when all NULL).
    """
    sums = sums or {}
    keys = list(keys)
    first: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    first += [F.sum(src).alias(f"__sum_{name}") for name, src in sums.items()]
    per_value = df.groupBy(*keys, distinct).agg(*first)
    second: list[Column] = []
    if rows_as:
        second.append(F.sum("__rows").cast("bigint").alias(rows_as))
    second.append(F.count(distinct).alias(distinct_as))
    second += [F.sum(f"__sum_{name}").alias(name) for name in sums]
    return per_value.groupBy(*keys).agg(*second)


def lower_median(df: DataFrame, column: str, steps: int = 1024) -> int | None:
    """The middle value of a whole-number column, the lower of two; None without values.

    Counts values per range and goes on in the range that holds the middle, so
    nothing is sorted or gathered, and only ``steps`` counts at a time come back.
    """
    low, high, n = df.agg(F.min(column), F.max(column), F.count(column)).first()
    wanted = (n + 1) // 2
    while n and low < high:
        width = (high - low) // steps + 1
        inside = df.where(F.col(column).between(low, high)).select(F.expr(f"({column} - {low}) div {width}").alias("at"))
        for at, many in sorted(inside.groupBy("at").count().collect()):
            if wanted <= many:
                low, high = low + at * width, min(high, low + (at + 1) * width - 1)
                break
            wanted -= many
    return low
