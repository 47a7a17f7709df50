"""Payloads, replies and files that look right at first sight; all made up for these tests."""

from __future__ import annotations

import io
import zipfile

import pytest

from settlekit.functions import json_doc, text, xml
from settlekit.plans import reconcile
from settlekit.sources import statements


@pytest.mark.parametrize("data, cents, reason", [
    ('{"amount":1.000000000000000001}', 100, "amount_mismatch"),
    ('{"amount":1.0000000000000000004}', 100, "amount_mismatch"),
    ('{"amount":12345678901234567.89}', 1234567890123456789, "matched"),
    ('{"amount":"1.00"}', 100, "matched"),
    (' {"amount":1} ', 100, "matched"),
    ('{"amount":"1.00"} zz', 100, "bad_payload"),
    ('{"amount":"1.00"}}', 100, "bad_payload"),
    ('{"amount":"1.00"},{"amount":"1.00"}', 100, "bad_payload"),
    ("{'amount':'1.00'}", 100, "bad_payload"),
    ('[{"amount":"1.00"}]', 100, "bad_payload"),
    ('{"amount":"n/a"}', 100, "bad_payload"),
    ('{"amount":null}', 100, "amount_missing"),
    ("{}", 100, "amount_missing"),
])
def test_only_an_exact_amount_of_one_object_matches(spark, data, cents, reason):
    staged = spark.createDataFrame([(1, 3101, 20240301, "k", data, False)],
                                   "id long, data_source_id long, execute_date long, match_key_value string, data string, checked boolean")
    ledger = spark.createDataFrame([("k", cents, "o", 1)], "third_serial string, channel_actual_amount long, pay_num string, seq long")
    assert reconcile.reconcile_payments(staged, ledger).first().reason == reason


def test_order_documents_are_one_object(spark):
    rows = [('{"status":"a"}', True), ("{}", True), ('{"status":"a"}}', False), ('{"status":"a"} x', False), ("{'status':'a'}", False),
            ("5", False), ("[]", False), ("", False), (None, None)]
    df = spark.createDataFrame(rows, "s string, ok boolean")
    for r in df.select("ok", json_doc.is_json_object("s").alias("o"), json_doc.parse_document("s").isNotNull().alias("p")).collect():
        assert r.o == r.p == bool(r.ok)


def test_numbers_keep_their_digits(spark):
    content = ('{"status": 7, "freight":-0.10, "o_id" : 12345678901234567.89, "labels":"1.50, 2 : \\" 3.0", "items":[{"price":1.50,"qty":2e3,"name":"a, 4.50]"}],'
               '"pays":[{"amount":0.10}]}')
    rows = [(content,), ('{"status":01}',), ('{1:"x"}',), ('{"status":1 2}',), ('{"status":1,"items":[' + '{"name":"x","price":1.0},' * 20_000 + '{"qty":3.00}]}',)]
    found = [r.d for r in spark.createDataFrame(rows, "s string").select(json_doc.parse_document("s").alias("d")).collect()]
    first = found[0]
    assert (first.status, first.freight, first.o_id, first.labels) == ("7", "-0.10", "12345678901234567.89", '1.50, 2 : " 3.0')
    assert (first["items"][0].price, first["items"][0].qty, first["items"][0].name, first.pays[0].amount) == ("1.50", "2e3", "a, 4.50]", "0.10")
    assert found[1:4] == [None] * 3 and found[4]["items"][-1].qty == "3.00"


@pytest.mark.parametrize("body, good", [
    ("<!DOCTYPE xml [<!ELEMENT xml ANY>]><xml><return_code>OK</return_code></xml>", True),
    ("<?xml version='1.0'?><?style a?><!DOCTYPE xml>\n<xml><return_code>OK</return_code></xml><?end?>", True),
    ("\ufeff<?xml version='1.0'?><xml><return_code>OK</return_code></xml>", True),
    ("<xml><return_code>OK</return_code><extra><xml>inner</xml></extra><xml/></xml>", True),
    ("<xml><return_code>OK</return_code></xml> more", False),
    ("<xml><return_code>OK</return_code></xml><a/>", False),
    ("<a/><xml><return_code>OK</return_code></xml>", False),
    ("<xml><return_code>OK</return_code></xml>", True),
    ("<!-- a --><xml><return_code><![CDATA[OK]]></return_code></xml>\n<!-- </xml> -->", True),
    ("<xml><return_code>OK</return_code></xml><xml/>", False),
    ("<xml><return_code>OK</return_code></xml></xml>", False),
    ("<xml><return_code>OK</return_code>", False),
    ("<a><return_code>OK</return_code></a>", False),
])
def test_replies_have_one_root(spark, body, good):
    reply = spark.createDataFrame([(body,)], "b string").select(xml.parse_reply("b").alias("r")).first().r
    assert (reply.error is None) == good and reply.return_code == ("OK" if good else None)


def test_white_space_of_every_kind_is_trimmed(spark):
    row = spark.createDataFrame([("\ta ,\n b\r\n",)], "s string").select(text.split_trimmed("s").alias("p")).first()
    assert row.p == ["a", "b"]


def test_rows_count_lines_and_long_fields_are_read():
    content = ('h1,h2\r\n"a\r\nb",1\r\n' + "x" * 200_000 + ',2\r\nc,3').encode("gbk")
    assert [(n, len(cells[0])) for n, cells in statements.csv_records(content)] == [(1, 2), (2, 4), (4, 200_000), (5, 1)]


def test_damaged_workbooks_give_no_rows():
    import pandas as pd

    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    strings = f"<sst {main}><si><t>AB</t><rPh><t>xy</t></rPh></si><si><r><t>C</t></r><r><t>D</t></r></si></sst>"
    rows = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'

    def book(sheet: str) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("xl/sharedStrings.xml", strings)
            z.writestr("xl/worksheets/sheet1.xml", sheet)
        return out.getvalue()

    whole, cut = book(f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>"), book(f"<worksheet {main}><sheetData>{rows}")
    at = whole.index(b"sheet1.xml") + 14
    damaged = whole[:at] + b"\xff" * 12 + whole[at + 12:]
    frame = pd.DataFrame({"merchant_id": list("abc"), "path": list("abc"), "content": [cut, damaged, whole]})
    found = pd.concat(statements.workbook_rows(iter([frame])))
    assert found[["path", "cells"]].values.tolist() == [["c", ["AB", "CD"]]]


@pytest.mark.parametrize("form, content, reason", [
    ("csv", b'a,b\r\n"x\r\ny",1\r\n', None), ("csv", b"", None), ("csv", b'a\r\n"x,1\r\ny,2', "open_quote"),
    ("csv", b"a\xff\xff", "bad_text"), ("zip", b"PK", "bad_archive"), ("pdf", b"", "unknown_format")])
def test_faults_of_landed_files(form, content, reason):
    assert statements.file_fault(form, "m", content) == reason
