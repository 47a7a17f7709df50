"""Trade fees and profit over a table of trades.

A trade row is ``(trade_id, price decimal(12,4), num decimal(9,0),
rate decimal(6,4))``: ``num`` shares bought at ``price`` and sold at
``price * (1 + rate)``.  All arithmetic is exact decimal; a NULL price gives
NULL results.  Fee rules are in :mod:`settlekit.functions.fees`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions import fees as fee
from settlekit.functions.fees import DEFAULT_SCHEDULE, OUT_TYPE, FeeSchedule

RATE_TYPE = "decimal(6,4)"
SCENARIO_STEPS = 29   # a zero rate is swept over +1% .. +29%
SCENARIO_STEP = Decimal("0.01")


def trade_fees(trades: DataFrame, schedule: FeeSchedule = DEFAULT_SCHEDULE) -> DataFrame:
    """Buy-side and sell-side fees of each trade."""
    p, n, r = F.col("price"), F.col("num"), F.col("rate")
    return trades.select("trade_id", "price", "num", "rate",
                         fee.buy_fees(p, n, schedule).alias("buy_fees"),
                         fee.sell_fees(p, n, r, schedule).alias("sell_fees"))


def trade_profit(trades: DataFrame, schedule: FeeSchedule = DEFAULT_SCHEDULE) -> DataFrame:
    """Outlay, sell price, fees and net profit of each trade.

    ``profit_2dp`` is the profit rounded half-up to cents for display.
    """
    p, n, r = F.col("price"), F.col("num"), F.col("rate")
    prof = fee.profit(p, n, r, schedule)
    return trades.select(
        "trade_id",
        (p * n).cast(OUT_TYPE).alias("outlay"),
        fee.sell_price(p, r).cast(OUT_TYPE).alias("sell_price"),
        fee.buy_fees(p, n, schedule).alias("buy_fees"),
        fee.sell_fees(p, n, r, schedule).alias("sell_fees"),
        prof.alias("profit"),
        F.round(prof, 2).cast("decimal(38,2)").alias("profit_2dp"))


def scenario_rates(rate) -> F.Column:
    """The rates to evaluate: the trade's own, or 1%..29% when it is zero."""
    sweep = F.transform(F.sequence(F.lit(1), F.lit(SCENARIO_STEPS)),
                        lambda k: (k * F.lit(str(SCENARIO_STEP)).cast(RATE_TYPE)).cast(RATE_TYPE))
    return F.when(rate == F.lit(0), sweep).otherwise(F.array(rate.cast(RATE_TYPE)))


def profit_scenarios(trades: DataFrame, schedule: FeeSchedule = DEFAULT_SCHEDULE) -> DataFrame:
    """Profit per trade and rate; zero-rate trades expand to 29 rows.

    The expansion is a per-row ``explode`` of a bounded array, so it runs
    inside the scan's tasks without a shuffle.
    """
    expanded = trades.select("trade_id", "price", "num",
                             F.explode(scenario_rates(F.col("rate"))).alias("rate"))
    p, n, r = F.col("price"), F.col("num"), F.col("rate")
    return expanded.select(
        "trade_id", "rate",
        fee.sell_price(p, r).cast(OUT_TYPE).alias("sell_price"),
        fee.buy_fees(p, n, schedule).alias("buy_fees"),
        fee.sell_fees(p, n, r, schedule).alias("sell_fees"),
        fee.profit(p, n, r, schedule).alias("profit"))
