"""Fee and profit reports over a ``trades`` table.

``trades`` holds ``trade_id, price decimal(12,4), num decimal(9,0),
rate decimal(6,4)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlekit.plans import fees as plan
from settlekit.sources.tables import read_table

TRADES = "trades"


def trade_fees(spark: SparkSession, tables: str) -> DataFrame:
    """Buy-side and sell-side fees of each trade."""
    return plan.trade_fees(read_table(spark, tables, TRADES))


def trade_profit(spark: SparkSession, tables: str) -> DataFrame:
    """Outlay, sell price, fees and profit of each trade."""
    return plan.trade_profit(read_table(spark, tables, TRADES))


def trade_profit_scenarios(spark: SparkSession, tables: str) -> DataFrame:
    """Profit per trade and rate, zero rates swept over 1%..29%."""
    return plan.profit_scenarios(read_table(spark, tables, TRADES))
