"""Reading tables from a folder and writing results back.

A "tables folder" holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Daily tables may
instead be folders partitioned by ``dayid=...``; both read the same way.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables: str, name: str) -> str:
    return os.path.join(tables, f"{name}.parquet")


def read_table(spark: SparkSession, tables: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table of a tables folder, optionally only some columns."""
    df = spark.read.parquet(table_path(tables, name))
    return df.select(*columns) if columns else df


def write_shards(df: DataFrame, target: str, shard_column: str = "shard") -> dict[int, str]:
    """Store a table as one table per shard below the new folder ``target``; returns their paths by shard number."""
    df.write.partitionBy(shard_column).parquet(target)
    numbers = [r[0] for r in df.select(shard_column).where(F.col(shard_column).isNotNull()).distinct().collect()]
    return {n: os.path.join(target, f"{shard_column}={n}") for n in sorted(numbers)}


def scan_shards(spark: SparkSession, paths: Sequence[str] | Mapping[int, str], shard_column: str = "shard",
                schema: T.StructType | None = None) -> DataFrame:
    """Present tables that hold one shard each as a single table.

    ``paths`` has the shards' folders by number, or in order from 0; each row
    gets its shard number, so a shard-routed lookup becomes an equi-join on
    ``(shard, key)``.  A common ``schema`` saves looking into every shard first.
    """
    if not paths:
        raise ValueError("no shard paths given")
    out = None
    for i, path in (paths.items() if isinstance(paths, Mapping) else enumerate(paths)):
        reader = spark.read.schema(schema) if schema else spark.read
        part = reader.parquet(path).withColumn(shard_column, F.lit(i))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def scan_partition(df: DataFrame, day: str, column: str = "dayid") -> DataFrame:
    """The rows of one load day.

    On a table partitioned by ``column`` this becomes a partition filter, so
    only that day's folder is listed and read; on a plain file it is pushed
    to the Parquet reader as a row-group filter.
    """
    return df.where(F.col(column) == F.lit(day))


def read_daily_table(spark: SparkSession, path: str, column: str = "dayid") -> DataFrame:
    """Read a ``column=value`` partitioned table keeping the day key as text.

    Partition discovery would type ``20240301`` as an integer; passing the
    schema back with the key as a string keeps ``yyyyMMdd`` keys textual, so
    filters on the key stay partition filters.
    """
    inferred = spark.read.parquet(path).schema
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == column else f.dataType,
                                         f.nullable, f.metadata) for f in inferred.fields])
    return spark.read.schema(schema).parquet(path)


def overwrite_partition(df: DataFrame, target: str, day: str, column: str = "dayid") -> None:
    """Replace one day of a ``column=value`` partitioned Parquet table.

    Only that day's folder is rewritten; other days stay.  Writing no rows
    clears the day (static overwrite), so re-running a day is idempotent.
    """
    if column in df.columns:
        df = df.drop(column)
    df.write.mode("overwrite").parquet(os.path.join(target, f"{column}={day}"))


def same_path(a: str, b: str) -> bool:
    """True when two paths name the same location (``file:`` scheme ignored)."""
    def norm(p: str) -> str:
        if p.startswith("file://"):
            p = p[len("file://"):]
        elif p.startswith("file:"):
            p = p[len("file:"):]
        return os.path.normpath(p) if "://" not in p else p.rstrip("/")
    return norm(a) == norm(b)


def schema_with_nullability(schema: T.StructType, required: Sequence[str]) -> T.StructType:
    """Copy of ``schema`` with the named top-level fields marked required."""
    req = set(required)
    return T.StructType([T.StructField(f.name, f.dataType, f.name not in req, f.metadata)
                         for f in schema.fields])
