"""Dataset repair and controlled writes for Parquet tables.

Repairs always write a new dataset and never touch their source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.sources.tables import same_path


def concat_files(spark: SparkSession, paths: Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Stack Parquet files by column name, keeping duplicates.

    A column missing from a file is NULL for its rows.  With ``columns``
    the result has exactly those columns, in that order.
    """
    frames = [spark.read.parquet(p) for p in paths]
    if not frames:
        raise ValueError("no paths given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*columns) if columns else out


def relax_nullability(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Rewrite ``src`` at ``dst`` with every top-level field optional.

    Spark reads every Parquet field as nullable and writes what it reads,
    so the copy's footer marks all fields optional; rows, types and column
    order are unchanged.  ``dst`` equal to ``src`` is refused.
    """
    if same_path(src, dst):
        raise ValueError("target path must differ from the source path")
    spark.read.parquet(src).write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def fill_nulls(df: DataFrame, text: str = "N/A",
               others: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULLs: every string column with ``text``, others per column.

    Column names and types are kept; columns without a fill value keep
    their NULLs.
    """
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    out = df.fillna(text, subset=string_cols) if string_cols else df
    if others:
        out = out.fillna(dict(others))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def write_filled(df: DataFrame, dst: str, text: str = "N/A",
                 others: Mapping[str, object] | None = None) -> None:
    """Write the NULL-filled rows to a new path."""
    fill_nulls(df, text, others).write.mode("errorifexists").parquet(dst)


def write_schema_only(df: DataFrame, column: str, metadata: Mapping[str, str], dst: str) -> bool:
    """Write zero rows with ``df``'s schema, tagging ``column`` with ``metadata``.

    Only the named field carries the metadata.  When the field is absent
    nothing is written and False is returned.
    """
    if column not in df.columns:
        return False
    tagged = df.withMetadata(column, dict(metadata))
    tagged.limit(0).write.mode("errorifexists").parquet(dst)
    return True


def _placeholder(data_type: T.DataType) -> Column:
    """A typed non-NULL literal; it is never emitted (NULLs raise first)."""
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if isinstance(data_type, (T.DateType,)):
        return F.lit("1970-01-01").cast("date")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01 00:00:00").cast(data_type)
    if isinstance(data_type, T.BinaryType):
        return F.lit(b"")
    return F.lit(0).cast(data_type)


def require(value: Column, name: str, data_type: T.DataType) -> Column:
    """``value`` as a non-nullable column that fails the job on a NULL."""
    checked = F.when(value.isNull(), F.raise_error(F.lit(f"NULL in required field {name}"))
                     ).otherwise(value)
    return F.coalesce(checked, _placeholder(data_type))


def conform(df: DataFrame, schema: T.StructType,
            conversions: Mapping[str, Column] | None = None) -> DataFrame:
    """Cast ``df`` to a declared schema, enforcing its required fields.

    Each field is ``conversions[name]`` when given, else the column of that
    name cast with ``try_cast``.  A NULL in a required field makes the job
    fail when it runs.
    """
    conversions = conversions or {}
    cols = []
    for f in schema.fields:
        value = conversions.get(f.name, F.col(f.name).try_cast(f.dataType))
        value = value.cast(f.dataType)
        cols.append((value if f.nullable else require(value, f.name, f.dataType)).alias(f.name))
    return df.select(*cols)


def write_with_schema(spark: SparkSession, df: DataFrame, schema: T.StructType, dst: str,
                      conversions: Mapping[str, Column] | None = None) -> DataFrame:
    """Write under a declared schema, then read the rows back.

    Required fields are written as ``required`` in the Parquet footer.  A
    NULL in a required field fails the write as a whole; the target folder,
    if this call created it, is removed again so nothing is left behind.
    """
    created = not _exists(spark, dst)
    try:
        conform(df, schema, conversions).write.mode("errorifexists").parquet(dst)
    except Exception:
        if created:
            _remove(spark, dst)
        raise
    return spark.read.parquet(dst)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _remove(spark: SparkSession, path: str) -> None:
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def yyyymmdd_to_date(value: Column) -> Column:
    """A ``yyyyMMdd`` number or text as a date; NULL unless a real date."""
    s = value.cast("string")
    iso = F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
    return F.when(s.rlike(r"^[0-9]{8}$"), iso.try_cast("date"))

