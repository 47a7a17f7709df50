"""Statement decoders on files built by the test (all content made up)."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from hypothesis import given, settings, strategies

from settlekit.plans import settlement
from settlekit.plans import statements as st
from settlekit.sources import statements as src

FILES = ("path string, merchant_id string, statement_date date, format string, "
         "landed_at timestamp_ntz, content binary")


def _xlsx(rows_xml: str, shared: list[str] | None = None) -> bytes:
    buf = io.BytesIO()
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{ns}" xmlns:r="http://schemas.openxmlformats.org/'
                   f'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" '
                   f'r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/data.xml"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/data.xml",
                   f'<worksheet xmlns="{ns}"><sheetData>{rows_xml}</sheetData></worksheet>')
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{items}</sst>')
    return buf.getvalue()


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _cell(ref: str, text: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


def _row(n: int, cells: list[str | None]) -> str:
    parts = []
    for i, v in enumerate(cells):
        if v is not None:
            parts.append(_cell(f"{chr(65 + i)}{n}", v))
    return f'<row r="{n}">{"".join(parts)}</row>'


def _files(spark):
    day = dt.date(2024, 3, 1)
    landed = dt.datetime(2024, 3, 2, 2, 0, 0)
    data16 = [f"v{i}" for i in range(16)]
    sheet = (_row(1, ["标题 20240301"]) + _row(2, ["终端号"] + ["h"] * 15) + _row(3, data16)
             + _row(4, [None, "x"] + ["y"] * 14) + _row(5, ["终端号"] + ["h"] * 15)
             + _row(6, data16[:15]) + '<row r="7"><c r="A7"><v>3.50</v></c>'
             + '<c r="C7" t="s"><v>1</v></c>' + "".join(_cell(f"{chr(65+i)}7", "z") for i in range(3, 16))
             + "</row>")
    good = _zip({"m1.xlsx": _xlsx(sheet, ["zero", "一"]), "readme.txt": b"other member"})
    wrong = _zip({"m9.xlsx": _xlsx(_row(1, ["a"]))})
    csv_text = ("交易时间,单号,备注\r\n2024-03-01 10:00:00,A1,\"含,逗号\"\r\n"
                "2024-02-29 23:59:59,A2,\r\n2024-03-01 00:00:00,A3,\"说\"\"明\"\"\"\r\n"
                "bad time,A4,x\r\n").encode("gbk")
    rows = [("https://h/d/m1_20240301.zip?t=1", "m1", day, "zip", landed, good),
            ("https://h/d/m2_20240301.zip?t=1", "m2", day, "zip", landed, wrong),
            ("https://h/d/m3_20240301.zip?t=1", "m3", day, "zip", landed, good[:40]),
            ("https://h/e/m4_20240301_1.csv", "m4", day, "csv", landed, csv_text),
            ("https://h/d/m1_20240229.zip?t=2", "m1", dt.date(2024, 2, 29), "zip", landed, good)]
    return spark.createDataFrame(rows, FILES)


def test_zip_members_status(spark):
    got = {r.merchant_id: r for r in src.zip_members(_files(spark)).collect()}
    assert got["m1"].status == "ok" and got["m1"].size == len(got["m1"].content)
    assert got["m2"].status == "missing_member" and got["m2"].content is None
    assert got["m3"].status == "bad_archive" and got["m3"].size is None


def test_workers_hold_one_archive_at_a_time(spark):
    # made-up files; the reader tells how many of them it is given at once
    files = _files(spark).where("format = 'zip'").select("merchant_id", "content").limit(1).crossJoin(
        spark.range(40).selectExpr("concat('f', id) path")).coalesce(1)

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"n": [sum(map(len, batches))]})
    assert [r.n for r in src._by_file(files, held, "n long").collect()] == [1] * 40
    assert "MapInPandas" not in st.statement_xlsx_rows(_files(spark))._jdf.queryExecution().toString()


def test_xlsx_rows_keep_every_row_and_gaps(spark):
    rows = st.statement_xlsx_rows(_files(spark).where("statement_date = '2024-03-01'")).collect()
    by_no = {r.row_no: r.cells for r in rows}
    assert sorted(by_no) == [1, 2, 3, 4, 5, 6, 7]
    assert by_no[1] == ["标题 20240301"]
    assert by_no[4][0] is None and by_no[4][1] == "x"
    assert by_no[7][:3] == ["3.50", None, "一"] and len(by_no[7]) == 16


def test_csv_rows_round_trip_chinese_and_quotes(spark):
    rows = sorted(src.statement_csv_rows(_files(spark)).collect(), key=lambda r: r.row_no)
    assert [r.row_no for r in rows] == [2, 3, 4, 5]
    assert rows[0].cells == ["2024-03-01 10:00:00", "A1", "含,逗号"]
    assert rows[1].cells == ["2024-02-29 23:59:59", "A2", None]
    assert rows[2].cells[2] == '说"明"'


def test_ingest_statements_for_a_pull_date(spark):
    got = st.ingest_statements(_files(spark), dt.date(2024, 3, 2)).collect()
    sheet = sorted((r.row_no, r.cells[0]) for r in got if r.merchant_id == "m1")
    assert sheet == [(3, "v0"), (4, None), (7, "3.50")]
    assert all(r.path.endswith("20240301.zip?t=1") for r in got if r.merchant_id == "m1")
    assert sorted(r.row_no for r in got if r.merchant_id == "m4") == [2, 3, 4, 5]
    bad = {r.merchant_id: r.reason for r in st.unreadable_files(_files(spark)).collect()}
    assert bad == {"m2": "missing_member", "m3": "bad_archive"}


def test_statement_window(spark):
    got = st.statement_window(_files(spark), dt.date(2024, 3, 2)).collect()
    assert sorted(r.row_no for r in got) == [2, 4]
    assert {r.trade_time for r in got} == {dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1)}


def test_sheet_cells_without_references_and_other_types():
    rows_xml = ('<row><c t="b"><v>1</v></c><c t="str"><v>f(x)</v></c><c/><c><v>2.5</v></c></row>'
                '<row r="9"><c r="C9"><is><t>ignored</t></is></c></row>')
    rows = list(src.sheet_rows(_xlsx(rows_xml)))
    assert rows[0] == (1, 1, ["1", "f(x)", None, "2.5"])
    assert rows[1] == (9, 2, [None, None, None])


def test_decoders_do_not_depend_on_arrow_batch_size(spark):
    files = _files(spark)
    before = sorted((r.path, r.row_no) for r in st.ingest_statements(files, dt.date(2024, 3, 2)).collect())
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        after = sorted((r.path, r.row_no) for r in st.ingest_statements(files, dt.date(2024, 3, 2)).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert after == before and before


FIELD = strategies.text('ab,"\r\n字', max_size=6).map(lambda f: '"' + f.replace('"', '""') + '"') | strategies.sampled_from(["", "a", 'a"b', "字", '"', '"x"y', "7"])


@settings(deadline=None, max_examples=500)
@given(strategies.lists(strategies.tuples(strategies.lists(FIELD, min_size=1, max_size=3), strategies.sampled_from(["\r\n", "\n", "\r"])), max_size=8), strategies.integers(1, 30))
def test_parts_of_a_file_have_the_records_of_the_whole(lines, part_bytes):
    content = "".join(",".join(cells) + end for cells, end in lines).encode("gbk")
    parts = [(before + n, cells) for before, part in src._csv_parts(content, part_bytes) for n, cells in src.csv_records(part)]
    assert parts == list(src.csv_records(content))
    last = list(csv.reader(io.StringIO(content.decode("gbk") + "\nend", newline="")))[-1]
    assert (src.csv_fault(content) == "open_quote") == (last != ["end"])


def test_large_files_are_cut_and_unreadable_ones_left_out(spark):
    # made-up statements; one ends in an open quote, one is not GBK
    rows = "".join(f'2024-03-01 10:00:{i % 60:02},s{i},"o ""{i}""\r\nsecond line",支付,成功,1.50\r\n' for i in range(500))
    good = ("h,h\r\n" + rows).encode("gbk")
    files = [("m1", "a", good), ("m2", "b", good + b'1,"open'), ("m3", "c", good + b"\xff\xff\r\n"), ("m4", "d", b""), ("m5", "e", None)]
    df = spark.createDataFrame([(m, p, "csv", dt.date(2024, 3, 1), c) for m, p, c in files],
                               "merchant_id string, path string, format string, statement_date date, content binary")
    whole = {tuple(map(str, r)) for r in src.statement_csv_rows(df).collect()}
    assert {tuple(map(str, r)) for r in src.statement_csv_rows(df, part_bytes=1000).collect()} == whole and len(whole) == 1502
    assert {r.merchant_id for r in st.ingest_statements(df, "2024-03-02").collect()} == {"m1"}
    assert [(r.merchant_id, r.n_rows) for r in settlement.statement_totals(df).collect()] == [("m1", 500)]
    assert {r.merchant_id: r.reason for r in st.unreadable_files(df).collect()} == {"m2": "open_quote", "m3": "bad_text"}
