"""Lenient date-time text: ``/`` or ``-`` separators, one- or two-digit parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with an optional hour:minute:second, after normalisation.
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$"


def normalize_date_text(value: Column | str) -> Column:
    """Replace ``/`` with ``-`` and remove outer spaces."""
    v = F.col(value) if isinstance(value, str) else value
    return F.trim(F.replace(v, F.lit("/"), F.lit("-")))


def parse_datetime(value: Column | str) -> Column:
    """Text → ``timestamp_ntz``; NULL unless it names a real calendar time.

    A shape check comes first because a bare cast would also accept text
    such as ``2024`` or ``2024-03``.
    """
    text = normalize_date_text(value)
    return F.when(text.rlike(DATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def reformat_datetime(value: Column | str, out_format: str) -> Column:
    """Parse lenient date text and write it in ``out_format`` (NULL if invalid)."""
    return F.date_format(parse_datetime(value), out_format)
