"""Ledger and lookup tables straight from an operational SQL database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def scan_ledger_jdbc(spark: SparkSession, url: str, table: str, columns: Sequence[str],
                     partition_column: str, lower_bound: int, upper_bound: int,
                     num_partitions: int, where: str | None = None,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read chosen columns of a table over JDBC in parallel range slices.

    ``partition_column`` (a numeric column such as a load sequence) is split
    into ``num_partitions`` ranges between the bounds, one query each, so
    the read spreads over executors instead of one connection.  ``where``
    (for example a load-date range) is sent to the database; Spark also
    pushes simple filters and the column list down on its own.
    """
    query = f"(SELECT {', '.join(columns)} FROM {table}"
    query += f" WHERE {where}) t" if where else ") t"
    return spark.read.jdbc(url, query, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=dict(properties or {}))
