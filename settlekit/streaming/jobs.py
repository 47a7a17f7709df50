"""Streaming reconciliation, card audit and gateway parsing."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlekit.plans import cards, gateway, reconcile


@dataclass(frozen=True)
class StreamTarget:
    """Where a streaming job keeps its progress and appends its rows."""

    sink: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "StreamTarget":
        return cls(os.path.join(folder, "sink"), os.path.join(folder, "checkpoint"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Ask the storage that holds the path, which need not be a local disk."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table as they land.

    ``path`` is the table's folder, or a single Parquet file, in which case
    its folder is watched for files of that name only.  The schema is taken
    from the table as it stands.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_folder(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start(rows: DataFrame, target: StreamTarget, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet sink with exactly-once commits."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", target.sink).option("checkpointLocation", target.checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_lookup(df: DataFrame, path: str) -> DataFrame:
    """Write a reduced lookup table once and return it read back.

    A stream-static join re-evaluates its static side on every micro-batch;
    joining a written table turns that into a plain scan instead of a
    re-aggregation of the raw table, and cuts the lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def reconcile_stream(staged: DataFrame, ledger: DataFrame, spec: reconcile.Ledger, *,
                     ledger_is_latest: bool = False) -> DataFrame:
    """Verdicts of statement rows as they are staged (ledger as it stands).

    Pass a ledger already reduced to one row per key (``reconcile.latest_ledger``
    written with :func:`write_lookup`) and ``ledger_is_latest=True`` so each
    micro-batch only scans it.
    """
    return reconcile.reconcile(staged, ledger, spec, ledger_is_latest=ledger_is_latest)


def start_card_audit(serials: DataFrame, user_cards: DataFrame, trades: DataFrame, details: DataFrame,
                     target: StreamTarget, *, reduced: bool = False) -> StreamingQuery:
    """Audit fund serials as they arrive, one verdict per serial id.

    Each micro-batch is an ordinary batch job, so its joins can split hot keys.
    Serials delivered again are told by the verdicts already in the sink; no
    state is kept beside them.  A batch has a folder of its own there, which a
    repeated attempt writes anew.  With ``reduced`` the lookups are
    ``cards.reduce_lookups`` output.
    """
    def audit(batch: DataFrame, number: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        new = batch.dropDuplicates(["id"])
        if number:
            done = batch.sparkSession.read.parquet(target.sink).where(F.col("batch") < number).select("serial_id")
            new = new.join(done, new["id"].eqNullSafe(done["serial_id"]), "left_anti")
        verdicts = cards.audit_card_payments(new, user_cards, trades, details, reduced=reduced)
        verdicts.write.mode("overwrite").parquet(os.path.join(target.sink, f"batch={number}"))

    return (serials.writeStream.foreachBatch(audit).option("checkpointLocation", target.checkpoint)
            .trigger(availableNow=True).start())


def read_card_audit(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """All verdicts of a card audit."""
    return spark.read.parquet(target.sink).drop("batch")


def gateway_replies_stream(messages: DataFrame) -> DataFrame:
    """Parsed reply fields of gateway messages as they are logged."""
    return gateway.reply_fields(messages)


def read_sink(spark: SparkSession, rows: DataFrame, target: StreamTarget) -> DataFrame:
    """The committed rows of a sink, with the stream's schema."""
    return spark.read.schema(rows.schema).parquet(target.sink)
