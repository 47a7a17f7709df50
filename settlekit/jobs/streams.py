"""Streaming jobs run to completion over the tables of a folder.

Each call processes everything available and returns all committed rows.
``target`` is the folder that keeps the sink and the progress: a later call with
the same one takes up only what has landed since.  Without it a call starts
afresh, below the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from settlekit.plans import cards, reconcile
from settlekit.plans.reconcile import PAYMENTS, REFUNDS
from settlekit.session import fresh_path
from settlekit.sources.tables import read_table, table_path
from settlekit.streaming import jobs as stream


def _target(spark: SparkSession, name: str, folder: str | None) -> stream.StreamTarget:
    return stream.StreamTarget.under(folder or fresh_path(spark, name))


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run(spark: SparkSession, rows: DataFrame, target: stream.StreamTarget) -> DataFrame:
    _finish(stream.start(rows, target))
    return stream.read_sink(spark, rows, target)


def _reconcile(spark: SparkSession, tables: str, ledger_table: str, spec,
               target: stream.StreamTarget) -> DataFrame:
    ledger = stream.write_lookup(
        reconcile.latest_ledger(read_table(spark, tables, ledger_table), spec), fresh_path(spark, "latest_ledger"))
    staged = stream.stream_table(spark, table_path(tables, "check_staged"))
    return _run(spark, stream.reconcile_stream(staged, ledger, spec, ledger_is_latest=True), target)


def reconcile_payments_stream(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Payment verdicts produced by the streaming job."""
    return _reconcile(spark, tables, "pay_ledger", PAYMENTS, _target(spark, "reconcile_payments_stream", target))


def reconcile_refunds_stream(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Refund verdicts produced by the streaming job."""
    return _reconcile(spark, tables, "refund_ledger", REFUNDS, _target(spark, "reconcile_refunds_stream", target))


def card_audit_stream(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Card-audit verdicts produced by the streaming job."""
    reduced = cards.reduce_lookups(read_table(spark, tables, "user_cards"),
                                   read_table(spark, tables, "shop_trades"),
                                   read_table(spark, tables, "fund_details"))
    lookups = [stream.write_lookup(df, fresh_path(spark, "card_lookups")) for df in reduced]
    serials = stream.stream_table(spark, table_path(tables, "card_serials"))
    to = _target(spark, "card_audit_stream", target)
    _finish(stream.start_card_audit(serials, *lookups, to, reduced=True))
    return stream.read_card_audit(spark, to)


def gateway_replies_stream(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Parsed gateway replies produced by the streaming job."""
    messages = stream.stream_table(spark, table_path(tables, "gateway_messages"))
    return _run(spark, stream.gateway_replies_stream(messages), _target(spark, "gateway_replies_stream", target))
