"""Card-audit reports over ``card_serials``, ``user_cards``, ``shop_trades`` and ``fund_details``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlekit.plans import cards as plan
from settlekit.session import fresh_path
from settlekit.sources.tables import read_table, scan_shards, write_shards


def audit_card_payments(spark: SparkSession, tables: str) -> DataFrame:
    """One code and reason per card serial."""
    return plan.audit_card_payments(
        read_table(spark, tables, "card_serials"), read_table(spark, tables, "user_cards"),
        read_table(spark, tables, "shop_trades"), read_table(spark, tables, "fund_details"))


def card_audit_outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Serials per verdict code and reason."""
    return plan.outcome_counts(audit_card_payments(spark, tables))


def serial_first_detail(spark: SparkSession, tables: str) -> DataFrame:
    """First undeleted fund detail of each card serial."""
    return plan.first_details(read_table(spark, tables, "fund_details"))


def tagged_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Trades per shard and how many carry tag 118."""
    return plan.tagged_trades(read_table(spark, tables, "shop_trades"))


def shop_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Trade shard of every shop that issued cards."""
    return plan.shop_shards(read_table(spark, tables, "user_cards"))


def misplaced_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Trades named by cards that their shop's shard lacks, with the shards that hold them.

    The trades are kept as one table per shard below the work folder, and read as one.
    """
    trades = read_table(spark, tables, "shop_trades", ["trade_id", "shard"])
    shards = write_shards(trades, fresh_path(spark, "trade_shards"))
    kept = scan_shards(spark, shards, schema=trades.select("trade_id").schema) if shards else trades
    return plan.misplaced_trades(read_table(spark, tables, "user_cards"), read_table(spark, tables, "card_serials"),
                                 read_table(spark, tables, "fund_details"), kept)
