"""The JVM's ``String.hashCode`` and shard routing, as Spark expressions.

Tables sharded by a service written for the JVM put a row in shard
``abs(s.hashCode() % n)``.  Spark's own ``hash`` is a different function,
so the 32-bit polynomial hash over UTF-16 code units is rebuilt here:
``h = 31 * h + unit`` from 0, wrapping at 32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = 1 << 32


def java_string_hash(value: Column | str) -> Column:
    """Signed 32-bit ``String.hashCode`` of a string column (NULL stays NULL)."""
    v = F.col(value) if isinstance(value, str) else value
    units_hex = F.regexp_extract_all(F.hex(F.encode(v, "UTF-16BE")),
                                     F.lit("([0-9A-F]{4})"), 1)
    units = F.transform(units_hex, lambda u: F.conv(u, 16, 10).cast("bigint"))
    unsigned = F.aggregate(units, F.lit(0).cast("bigint"),
                           lambda h, u: F.pmod(h * 31 + u, F.lit(_MOD)))
    signed = F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(_MOD)).otherwise(unsigned)
    return F.when(v.isNotNull(), signed.cast("int"))


def shard_of(value: Column | str, shards: int = 64) -> Column:
    """``abs(hashCode % shards)`` with ``%`` keeping the sign of the hash."""
    h = java_string_hash(value)
    return F.abs(h % F.lit(shards)).cast("int")
