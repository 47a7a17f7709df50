"""Whitespace listings (pod tables, socket tables) as typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(line: Column | str, position: int) -> Column:
    """The ``position``-th (1-based) whitespace-separated field of a line."""
    text = F.trim(F.col(line) if isinstance(line, str) else line)
    return F.try_element_at(F.split(text, r"\s+"), F.lit(position))


def endpoint_host(endpoint: Column) -> Column:
    """Host part of ``host:port`` (everything before the last ``:``)."""
    return F.regexp_extract(endpoint, r"^(.*):([^:]*)$", 1)


def endpoint_port(endpoint: Column) -> Column:
    """Port of ``host:port`` as an integer; NULL for ``*`` or text."""
    return F.regexp_extract(endpoint, r"^(.*):([^:]*)$", 2).try_cast("int")


def app_code(pod: Column | str, marker: str, aliases: dict[str, str] | None = None) -> Column:
    """Application code of a pod: the name cut at ``marker``, then renamed by ``aliases``."""
    p = F.col(pod) if isinstance(pod, str) else pod
    code = F.regexp_replace(p, F.lit(_quote(marker) + ".*$"), F.lit(""))
    if not aliases:
        return code
    from settlekit.functions.text import literal_map
    return F.coalesce(F.try_element_at(literal_map(aliases), code), code)


def _quote(text: str) -> str:
    import re
    return re.escape(text)
