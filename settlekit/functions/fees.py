"""Brokerage fees for share trades, in exact decimal arithmetic.

With ``n`` shares bought at ``price`` and sold at ``price * (1 + rate)``:

* both sides pay commission ``max(0.0049 n, 0.99)``, platform fee
  ``max(0.005 n, 1)`` and settlement ``0.003 n``;
* the sell side also pays a regulatory fee ``max(0.0000221 * sell_price * n,
  0.01)`` and an activity fee ``0.000119 n`` clamped to ``[0.01, 5.95]``.

Rates live in a :class:`FeeSchedule` so callers can swap in their broker's.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

OUT_TYPE = "decimal(38,15)"


@dataclass(frozen=True)
class FeeSchedule:
    """Per-share rates, floors and caps of a broker's fee schedule."""

    commission_per_share: Decimal = Decimal("0.0049")
    commission_min: Decimal = Decimal("0.99")
    platform_per_share: Decimal = Decimal("0.005")
    platform_min: Decimal = Decimal("1")
    settlement_per_share: Decimal = Decimal("0.003")
    regulatory_rate: Decimal = Decimal("0.0000221")
    regulatory_min: Decimal = Decimal("0.01")
    activity_per_share: Decimal = Decimal("0.000119")
    activity_min: Decimal = Decimal("0.01")
    activity_max: Decimal = Decimal("5.95")


DEFAULT_SCHEDULE = FeeSchedule()


def _lit(d: Decimal) -> Column:
    """A decimal literal with the narrowest type, so products keep their scale."""
    t = d.as_tuple()
    scale = max(-t.exponent, 0)
    return F.lit(str(d)).cast(f"decimal({max(len(t.digits), scale, 1)},{scale})")


# The regulatory fee is far below 10**17; a narrower type than the product's
# natural one keeps 15 decimal places when it is added to the other fees.
_REGULATORY_TYPE = "decimal(32,15)"


def sell_price(price: Column, rate: Column) -> Column:
    """``price * (1 + rate)``, exact."""
    return price * (_lit(Decimal(1)) + rate)


def side_fees(num: Column, s: FeeSchedule = DEFAULT_SCHEDULE) -> Column:
    """Commission + platform + settlement, charged on each side."""
    commission = F.greatest(num * _lit(s.commission_per_share), _lit(s.commission_min))
    platform = F.greatest(num * _lit(s.platform_per_share), _lit(s.platform_min))
    settlement = num * _lit(s.settlement_per_share)
    return commission + platform + settlement


def _buy_fees(price: Column, num: Column, s: FeeSchedule) -> Column:
    return F.when(price.isNotNull() & num.isNotNull(), side_fees(num, s))


def _sell_fees(price: Column, num: Column, rate: Column, s: FeeSchedule) -> Column:
    sp = sell_price(price, rate)
    regulatory = F.greatest(_lit(s.regulatory_rate) * sp * num,
                            _lit(s.regulatory_min)).cast(_REGULATORY_TYPE)
    activity = F.least(F.greatest(num * _lit(s.activity_per_share), _lit(s.activity_min)),
                       _lit(s.activity_max))
    total = side_fees(num, s) + regulatory + activity
    return F.when(price.isNotNull() & num.isNotNull() & rate.isNotNull(), total)


def buy_fees(price: Column, num: Column, s: FeeSchedule = DEFAULT_SCHEDULE) -> Column:
    """Buy-side fees; NULL when price or quantity is NULL."""
    return _buy_fees(price, num, s).cast(OUT_TYPE)


def sell_fees(price: Column, num: Column, rate: Column,
              s: FeeSchedule = DEFAULT_SCHEDULE) -> Column:
    """Sell-side fees, including the regulatory and activity fees."""
    return _sell_fees(price, num, rate, s).cast(OUT_TYPE)


def profit(price: Column, num: Column, rate: Column,
           s: FeeSchedule = DEFAULT_SCHEDULE) -> Column:
    """``(sell_price - price) * n - buy_fees - sell_fees``, exact."""
    gain = (sell_price(price, rate) - price) * num
    return (gain - _buy_fees(price, num, s) - _sell_fees(price, num, rate, s)).cast(OUT_TYPE)
