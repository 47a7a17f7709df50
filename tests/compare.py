"""Helpers that compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            path = os.path.join(tables, name)
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_col: bool = False):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        return json.dumps(json.loads(v, parse_float=Decimal, parse_int=Decimal),
                          sort_keys=True, default=lambda d: str(d.normalize()))
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("D", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("F", round(v, 9))
    if isinstance(v, int):
        return ("D", str(Decimal(v)))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df, json_cols=()) -> tuple[list[str], Counter]:
    cols = df.columns
    rows = Counter(tuple(_norm(r[c], c in json_cols) for c in cols) for r in df.collect())
    return cols, rows


def rows_of_sql(con, sql: str, json_cols=()) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = Counter(tuple(_norm(v, c in json_cols) for c, v in zip(cols, r)) for r in cur.fetchall())
    return cols, rows


def diff(df, con, sql: str, json_cols=()) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    scols, srows = rows_of_spark(df, json_cols)
    dcols, drows = rows_of_sql(con, sql, json_cols)
    if scols != dcols:
        return f"columns differ: spark {scols} sql {dcols}"
    if srows == drows:
        return None
    only_s = list((srows - drows).elements())[:3]
    only_d = list((drows - srows).elements())[:3]
    return (f"rows differ: spark {sum(srows.values())} sql {sum(drows.values())}; "
            f"spark-only {only_s}; sql-only {only_d}")
