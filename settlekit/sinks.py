"""Where report rows go: keyed snapshots, tables published together, quarantine routing, appends.

Without a table format that supports MERGE, a keyed snapshot is kept as
immutable versions ``<target>/version=N``: a merge reads the newest
version, combines it with the new rows, keeps the latest row per key and
writes version N+1.  Readers always read the newest complete version, and a
failed merge leaves the previous version untouched.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators.dedup import keep_latest
from settlekit.plans import orders

_VERSION = re.compile(r"^version=(\d+)$")


def _versions(spark: SparkSession, target: str, complete_only: bool = True) -> list[int]:
    """Version numbers under ``target``; complete ones carry a ``_SUCCESS`` marker."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = _VERSION.match(status.getPath().getName())
        if m and (not complete_only
                  or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            found.append(int(m.group(1)))
    return sorted(found)


def read_snapshot(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest complete version of a keyed snapshot, or None."""
    versions = _versions(spark, target)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(target, f"version={versions[-1]}"))


def merge_documents(spark: SparkSession, raw: DataFrame, target: str) -> int:
    """Merge raw order documents into the keyed table; returns the new version.

    For each (data_id, wms_name) the row with the greatest edit_time, dayid
    and content wins, whether it was stored before or arrives now.  ``loads``
    keeps the number of rows per load day, so a day that is merged again
    replaces its count; ``n_versions`` is their sum.
    """
    key, order = ["data_id", "wms_name"], ["edit_time", "dayid", "content", "create_time"]
    docs = orders.sale_orders(raw).select(*key, *order)
    arriving = keep_latest(docs, [*key, "dayid"], ["edit_time", "content"], count_as="n").select(
        *key, *order, F.array(F.struct("dayid", "n")).alias("loads"), F.lit(True).alias("is_new"))
    current = read_snapshot(spark, target)
    if current is not None:
        arriving = arriving.unionByName(current.drop("n_versions").withColumn("is_new", F.lit(False)))
    grouped = arriving.groupBy(*key).agg(
        F.max(F.struct(*order)).alias("latest"),
        F.flatten(F.collect_list(F.when(F.col("is_new"), F.col("loads")))).alias("new"),
        F.flatten(F.collect_list(F.when(~F.col("is_new"), F.col("loads")))).alias("old"))
    kept = F.filter("old", lambda o: ~F.exists("new", lambda n: n["dayid"].eqNullSafe(o["dayid"])))
    merged = (grouped.select(*key, "latest.*", F.concat("new", kept).alias("loads"))
              .withColumn("n_versions", F.aggregate("loads", F.lit(0).cast("long"), lambda total, load: total + load["n"])))
    # A merge that died mid-write leaves an incomplete folder; skip past it.
    versions = _versions(spark, target, complete_only=False)
    version = (versions[-1] + 1) if versions else 1
    merged.write.mode("errorifexists").parquet(os.path.join(target, f"version={version}"))
    return version


def route_documents(raw: DataFrame, target: str) -> None:
    """Write loadable sale-order rows and quarantined ones in one pass.

    Rows land in ``<target>/status=loaded`` or ``<target>/status=quarantined``
    (with their reason), so both tables come from a single scan and parse.
    """
    routed = orders.with_quarantine_reason(raw).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")))
    routed.write.mode("overwrite").partitionBy("status").parquet(target)


def publish(spark: SparkSession, target: str, tables: Mapping[str, Callable[[dict[str, DataFrame]], DataFrame]]) -> dict[str, DataFrame]:
    """Write several tables that belong together as one new version below ``target``; returns them as stored.

    Each table is made by a function of those written before it.  The version
    counts only once all tables are complete: readers see every table of a run or
    none, and a run that failed or is repeated leaves the version before in place
    until then.  A concurrent run with the same target fails instead of mixing in.
    """
    versions = _versions(spark, target, complete_only=False)
    folder = os.path.join(target, f"version={versions[-1] + 1 if versions else 1}")
    written: dict[str, DataFrame] = {}
    for name, make in tables.items():
        make(written).write.mode("errorifexists").parquet(os.path.join(folder, name))
        written[name] = spark.read.parquet(os.path.join(folder, name))
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return written


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """One table of the newest complete version below ``target``, or None."""
    versions = _versions(spark, target)
    return spark.read.parquet(os.path.join(target, f"version={versions[-1]}", name)) if versions else None


def append(df: DataFrame, target: str) -> None:
    """Append rows (check records, audit verdicts) to a Parquet table."""
    df.write.mode("append").parquet(target)


def replace(df: DataFrame, target: str) -> None:
    """Replace a report table with new rows."""
    df.write.mode("overwrite").parquet(target)


def load_order_day(raw: DataFrame, bundle_skus: DataFrame, item_skus: DataFrame, day: str,
                   lines_target: str, routed_target: str) -> None:
    """The daily order load: route the day's documents, then replace its order lines.

    Loadable and quarantined sale-order rows of the day land under
    ``routed_target/<day>/status=...``; the day's order lines replace
    ``lines_target/dayid=<day>``.  Re-running a day gives the same folders.
    """
    from settlekit.sources.tables import overwrite_partition, scan_partition

    route_documents(scan_partition(raw, day), os.path.join(routed_target, day))
    overwrite_partition(orders.order_lines(raw, bundle_skus, item_skus, day), lines_target, day)
