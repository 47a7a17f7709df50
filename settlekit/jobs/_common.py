"""Shared helpers of the entry points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_value(df: DataFrame, column: str):
    """The greatest value of one column (a one-row aggregate)."""
    return df.agg(F.max(column)).first()[0]


def next_pull(files: DataFrame, pull_date: dt.date | None = None) -> dt.date | None:
    """The given pull date, or the day after the latest statement day."""
    if pull_date is not None:
        return pull_date
    latest = latest_value(files, "statement_date")
    return None if latest is None else latest + dt.timedelta(days=1)
