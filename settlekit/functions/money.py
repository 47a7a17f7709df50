"""Exact money: decimal parsing of text amounts and cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(value: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Numeric text (or a JSON number's text) as a decimal; otherwise NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return v.try_cast(f"decimal({precision},{scale})")


def cents_to_amount(cents: Column | str, precision: int = 38, scale: int = 18) -> Column:
    """Whole cents divided by 100, exactly."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},{scale})")
