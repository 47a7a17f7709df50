"""Parquet audits, repairs and controlled writes on files the test writes."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.plans import datasets as ds
from settlekit.sources import parquet_files as pf


def _write_files(folder: str) -> list[str]:
    # Small made-up table; two of its four copies are damaged on purpose below.
    table = pa.table({"A": pa.array([1, 2, None, 4], pa.int64()),
                      "B": pa.array(["foo", None, "foo", "bar"]),
                      "C": pa.array([1.1, 2.2, 3.3, None])})
    paths = []
    for i in range(4):
        path = os.path.join(folder, f"part{i}.parquet")
        pq.write_table(table, path, write_page_checksum=True)
        paths.append(path)
    size = os.path.getsize(paths[2])
    with open(paths[2], "r+b") as fh:          # cut the footer off
        fh.truncate(size - 40)
    meta = pq.ParquetFile(paths[3]).metadata
    chunk = meta.row_group(0).column(1)        # damage column B
    with open(paths[3], "r+b") as fh:
        fh.seek(chunk.data_page_offset)
        fh.write(b"\xff" * 30)
    return paths


def test_file_checks_name_the_damage(spark, scratch):
    _write_files(scratch)
    files = {r.file_name: r for r in pf.check_files(spark, scratch).collect()}
    assert files["part0.parquet"].readable and files["part0.parquet"].n_rows == 4
    assert files["part1.parquet"].error is None
    for bad in ("part2.parquet", "part3.parquet"):
        assert files[bad].readable is False and files[bad].error and files[bad].n_rows is None
    cols = {(r.file_name, r.column_name): r.readable for r in pf.check_columns(spark, scratch).collect()}
    assert cols[("part2.parquet", None)] is False
    assert cols[("part3.parquet", "B")] is False
    assert cols[("part3.parquet", "A")] and cols[("part3.parquet", "C")]
    assert cols[("part0.parquet", "B")]
    facts = {r.file_name: r for r in pf.describe_files(spark, scratch).collect()}
    assert facts["part2.parquet"].ok is False and facts["part2.parquet"].n_rows is None
    f0 = facts["part0.parquet"]
    assert (f0.ok, f0.n_rows, f0.n_row_groups, f0.n_columns) == (True, 4, 1, 3)
    assert "A int64" in f0.schema_text and "B string" in f0.schema_text


def test_relax_nullability_refuses_its_source(spark, scratch):
    src = os.path.join(scratch, "src")
    schema = T.StructType([T.StructField("id", T.LongType(), False),
                           T.StructField("name", T.StringType(), False)])
    ds.write_with_schema(spark, spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string"),
                         schema, src)
    part = [os.path.join(src, n) for n in os.listdir(src) if n.endswith(".parquet")][0]
    assert pf.footer_nullability(part) == {"id": False, "name": False}
    with pytest.raises(ValueError):
        ds.relax_nullability(spark, src, src + "/")
    dst = os.path.join(scratch, "dst")
    out = ds.relax_nullability(spark, src, dst)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b")]
    part = [os.path.join(dst, n) for n in os.listdir(dst) if n.endswith(".parquet")][0]
    assert pf.footer_nullability(part) == {"id": True, "name": True}


def test_declared_write_fails_whole_on_null_in_required_field(spark, scratch):
    schema = T.StructType([T.StructField("name", T.StringType(), True),
                           T.StructField("age", T.IntegerType(), False)])
    ok = ds.write_with_schema(spark, spark.createDataFrame([("Alice", 7), (None, 7)], "name string, age long"),
                              schema, os.path.join(scratch, "ok"))
    assert sorted(ok.collect(), key=lambda r: (r.name is not None, r.name)) == [(None, 7), ("Alice", 7)]
    target = os.path.join(scratch, "bad")
    with pytest.raises(Exception):
        ds.write_with_schema(spark, spark.createDataFrame([("Alice", 7), ("Bob", None)],
                                                          "name string, age long"), schema, target)
    assert not os.path.exists(target)


def test_fill_nulls_keeps_the_schema(spark):
    df = spark.createDataFrame([("a", None, None, 1), (None, 5, "x", 2)],
                               "third_serial string, channel_actual_amount long, pay_num string, seq long")
    out = ds.fill_nulls(df, "N/A", {"channel_actual_amount": 0})
    assert out.dtypes == df.dtypes
    assert sorted(tuple(r) for r in out.collect()) == [("N/A", 5, "x", 2), ("a", 0, "N/A", 1)]


def test_schema_only_write(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "shop_id string, n int")
    dst = os.path.join(scratch, "empty")
    assert ds.write_schema_only(df, "shop_id", {"required": "optional"}, dst)
    back = spark.read.parquet(dst)
    assert back.count() == 0 and back.columns == ["shop_id", "n"]
    assert back.schema["shop_id"].metadata == {"required": "optional"}
    assert back.schema["n"].metadata == {}
    assert not ds.write_schema_only(df, "absent", {"required": "optional"}, os.path.join(scratch, "no"))
    assert not os.path.exists(os.path.join(scratch, "no"))


def test_concat_files_by_name(spark, scratch):
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    spark.createDataFrame([(1, "x", True)], "id long, s string, f boolean").write.parquet(a)
    spark.createDataFrame([(1, "x"), (2, "y")], "id long, s string").write.parquet(b)
    out = ds.concat_files(spark, [a, b], ["id", "s", "f"])
    from collections import Counter
    assert Counter(tuple(r) for r in out.collect()) == Counter(
        [(1, "x", None), (1, "x", True), (2, "y", None)])


def test_yyyymmdd_to_date(spark):
    rows = spark.createDataFrame([(20240301,), (20240230,), (2024,), (None,)], "d long")
    got = [r[0] for r in rows.select(ds.yyyymmdd_to_date(F.col("d"))).collect()]
    assert [str(g) if g else None for g in got] == ["2024-03-01", None, None, None]
