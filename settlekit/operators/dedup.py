"""Keep one row per key: the latest or the earliest by an ordering.

Both are written as a grouped ``max``/``min`` over a struct whose first
fields are the ordering columns.  That is a hash aggregate with map-side
partial aggregation: a key holding a large share of the rows is reduced
inside each input task before the shuffle, unlike a ``row_number`` window,
which would sort every row of a hot key inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool,
          count_as: str | None) -> DataFrame:
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.max(packed) if latest else F.min(packed)
    aggs = [agg.alias(_PICK)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(f"{_PICK}.{c}").alias(c) for c in order + rest]
    if count_as:
        out.append(F.col(count_as))
    return picked.select(*out).select(*df.columns, *([count_as] if count_as else []))


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                count_as: str | None = None) -> DataFrame:
    """One row per key: the one greatest in ``order`` (compared left to right).

    NULL keys form their own group.  Rows that tie on every ordering column
    are then compared on the remaining columns, so the result is
    deterministic.  With ``count_as``, the number of input rows of the key is
    added under that name.
    """
    return _pick(df, keys, order, True, count_as)


def keep_earliest(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  count_as: str | None = None) -> DataFrame:
    """One row per key: the one least in ``order``."""
    return _pick(df, keys, order, False, count_as)
