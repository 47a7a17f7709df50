"""Per-file checks of a Parquet dataset, run inside Spark tasks.

Spark reads a whole dataset as one relation, so a damaged file fails the
job and ``count()`` can succeed on a file whose columns are unreadable.
These checks instead list the dataset's files with Spark's ``binaryFile``
source (paths only; file bytes are not loaded into rows) and decode each
file with PyArrow inside a ``mapInPandas`` task, catching errors per file
and per column.  Spark packs files into tasks by size, so the work spreads
over the cluster like any scan.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.session import ship_package

FILE_CHECK_SCHEMA = "file_name string, readable boolean, n_rows bigint, error string"
COLUMN_CHECK_SCHEMA = "file_name string, column_name string, readable boolean"
FOOTER_SCHEMA = ("file_name string, ok boolean, n_rows bigint, n_row_groups int, "
                 "n_columns int, schema_text string")


def list_files(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """Paths of the files under ``folder`` matching ``pattern`` (recursively)."""
    ship_package(spark)
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder).select("path", "length"))


def _open(path: str):
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        fs, target = pafs.LocalFileSystem(), unquote(parsed.path)
    else:
        fs, target = pafs.FileSystem.from_uri(path)
    return pq.ParquetFile(fs.open_input_file(target), page_checksum_verification=True)


def _error(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def _base(path: str) -> str:
    return posixpath.basename(unquote(urlparse(path).path))


def _check_file(path: str) -> tuple:
    try:
        pf = _open(path)
        rows = 0
        for i in range(pf.metadata.num_row_groups):
            rows += pf.read_row_group(i).num_rows
        return _base(path), True, rows, None
    except Exception as exc:  # any decode failure marks the file unreadable
        return _base(path), False, None, _error(exc)


def _check_columns(path: str) -> list[tuple]:
    try:
        pf = _open(path)
        names = pf.schema_arrow.names
    except Exception:
        return [(_base(path), None, False)]
    out = []
    for name in names:
        try:
            for i in range(pf.metadata.num_row_groups):
                pf.read_row_group(i, columns=[name])
            out.append((_base(path), name, True))
        except Exception:
            out.append((_base(path), name, False))
    return out


def _footer(path: str) -> tuple:
    try:
        pf = _open(path)
        md = pf.metadata
        schema = ", ".join(
            f"{f.name} {f.type}{'' if f.nullable else ' not null'}" for f in pf.schema_arrow)
        return _base(path), True, md.num_rows, md.num_row_groups, md.num_columns, schema
    except Exception:
        return _base(path), False, None, None, None, None


def _per_file(fn, columns: list[str], many: bool = False):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path in pdf["path"]:
                if many:
                    rows.extend(fn(path))
                else:
                    rows.append(fn(path))
            yield pd.DataFrame(rows, columns=columns)
    return run


def check_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: does a full read succeed, and if not, why?"""
    return list_files(spark, folder).select("path").mapInPandas(
        _per_file(_check_file, ["file_name", "readable", "n_rows", "error"]), FILE_CHECK_SCHEMA)


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (file, top-level column): can every value be decoded?

    A file whose footer cannot be read gives one row with a NULL column.
    """
    return list_files(spark, folder).select("path").mapInPandas(
        _per_file(_check_columns, ["file_name", "column_name", "readable"], many=True),
        COLUMN_CHECK_SCHEMA)


def describe_files(spark: SparkSession, folder: str) -> DataFrame:
    """Footer facts of each file: rows, row groups, leaf columns, schema."""
    return list_files(spark, folder).select("path").mapInPandas(
        _per_file(_footer, ["file_name", "ok", "n_rows", "n_row_groups", "n_columns",
                            "schema_text"]), FOOTER_SCHEMA)


def footer_nullability(path: str) -> dict[str, bool]:
    """Top-level field → nullable, as written in one Parquet file's footer."""
    pf = _open(path)
    return {f.name: f.nullable for f in pf.schema_arrow}
