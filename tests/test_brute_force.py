"""Reports without reference SQL, checked against plain-Python versions on the test tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import re
import zipfile
from collections import Counter
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from settlekit.jobs import reconcile as jobs_reconcile
from settlekit.jobs import statements as jobs_statements
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]
MESSAGES = {"amount_missing": "三方渠道金额为空", "ledger_missing": "我方数据为空",
            "amount_mismatch": "金额不等"}


def _rows(folder, table):
    return pq.read_table(os.path.join(data_dir(), folder, f"{table}.parquet")).to_pylist()


def _decimal(text):
    try:
        value = Decimal(text.strip())
    except (InvalidOperation, AttributeError):
        return None
    return value if value.is_finite() else None


def _expected_records(folder, source, ledger_table, key, cents, order_no):
    latest = {}
    for r in _rows(folder, ledger_table):
        if r[key] not in latest or r["seq"] > latest[r[key]]["seq"]:
            latest[r[key]] = r
    out = []
    for s in _rows(folder, "check_staged"):
        if s["data_source_id"] != source or s["checked"]:
            continue
        try:
            obj = json.loads(s["data"], parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            reason, amount = "bad_payload", None
        else:
            raw = obj.get("amount")
            text = None if raw is None else (raw if isinstance(raw, str) else str(raw))
            amount = _decimal(text) if isinstance(raw, (str, Decimal)) else None
            if text is None or text == "":
                reason = "amount_missing"
            elif amount is None:
                reason = "bad_payload"
            else:
                reason = None
        led = latest.get(s["match_key_value"]) if s["match_key_value"] is not None else None
        ledger_amount = None if led is None or led[cents] is None else Decimal(led[cents]) / 100
        if reason is None:
            if led is None:
                reason = "ledger_missing"
            elif led[cents] is None:
                reason = "ledger_amount_missing"
            elif amount == ledger_amount:
                reason = "matched"
            else:
                reason = "amount_mismatch"
        statement = [obj] if isinstance(obj, dict) else [{}]
        target = ([{"amount": ledger_amount, key: led[key], "orderNo": led[order_no]}]
                  if led is not None else [{}])
        out.append((reason, statement, target))
    return out


def _canon(value):
    return json.dumps(value, sort_keys=True, default=lambda d: str(Decimal(d).normalize()))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("kind", ["payments", "refunds"])
def test_check_records_match_plain_python(spark, folder, kind):
    tables = os.path.join(data_dir(), folder)
    if kind == "payments":
        df = jobs_reconcile.check_result_records(spark, tables)
        expected = _expected_records(folder, 3101, "pay_ledger", "third_serial",
                                     "channel_actual_amount", "pay_num")
    else:
        df = jobs_reconcile.refund_check_records(spark, tables)
        expected = _expected_records(folder, 3102, "refund_ledger", "refund_sub_no",
                                     "refund_amount", "refund_channel_settle_no")

    def parse(text):
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)

    got = Counter((r.result, r.error, _canon(parse(r.data_source_data)),
                   _canon(parse(r.target_data_source_data))) for r in df.collect())
    want = Counter((1 if reason == "matched" else 0, MESSAGES.get(reason), _canon(st), _canon(tg))
                   for reason, st, tg in expected if reason not in ("bad_payload", "ledger_amount_missing"))
    others = Counter((0, _canon(st), _canon(tg)) for reason, st, tg in expected
                     if reason in ("bad_payload", "ledger_amount_missing"))
    assert Counter({k: v for k, v in got.items() if k[1] in MESSAGES.values() or k[0] == 1}) == want
    assert Counter((k[0], k[2], k[3]) for k, v in got.items() for _ in range(v)
                   if k[0] == 0 and k[1] not in MESSAGES.values()) == others


def _files(folder):
    return _rows(folder, "statement_files")


def _csv_rows(content):
    text = content.decode("gbk", errors="replace")
    rows = list(csv.reader(io.StringIO(text, newline="")))
    return [(n, [c if c != "" else None for c in row] if row else [None])
            for n, row in enumerate(rows, start=1) if n > 1]


def _sheet(workbook):
    ns = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    with zipfile.ZipFile(io.BytesIO(workbook)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{ns}t")) for si in root.iter(f"{ns}si")]
        sheet = ElementTree.fromstring(book.read("xl/worksheets/sheet1.xml"))
    out = []
    for pos, row in enumerate(sheet.iter(f"{ns}row"), start=1):
        cells = {}
        for c in row.iter(f"{ns}c"):
            col = 0
            for ch in re.match(r"[A-Z]+", c.get("r")).group(0):
                col = col * 26 + ord(ch) - 64
            if c.get("t") == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{ns}t"))
            else:
                v = c.find(f"{ns}v")
                value = None if v is None else (v.text or "")
                if c.get("t") == "s" and value is not None:
                    value = shared[int(value)]
            cells[col - 1] = value
        width = max(cells) + 1 if cells else 0
        out.append((int(row.get("r")), pos, [cells.get(i) for i in range(width)]))
    return out


def _member(content, name):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            return ("ok", z.read(name)) if name in z.namelist() else ("missing_member", None)
    except Exception:
        return "bad_archive", None


@pytest.mark.parametrize("folder", FOLDERS)
def test_statement_decoders_match_plain_python(spark, folder):
    tables = os.path.join(data_dir(), folder)
    files = _files(folder)
    members = {f["path"]: _member(f["content"], f["merchant_id"] + ".xlsx")
               for f in files if f["format"] == "zip"}
    got = {r.path: (r.status, r.size) for r in jobs_statements.zip_member_extract(spark, tables).collect()}
    assert got == {p: (s, len(b) if b is not None else None) for p, (s, b) in members.items()}
    sheets = {p: _sheet(b) for p, (s, b) in members.items() if s == "ok"}
    got_x = Counter((r.path, r.row_no, tuple(r.cells))
                    for r in jobs_statements.statement_xlsx_rows(spark, tables).collect())
    assert got_x == Counter((p, n, tuple(c)) for p, rows in sheets.items() for n, _, c in rows)
    csvs = {f["path"]: (f["merchant_id"], _csv_rows(f["content"])) for f in files if f["format"] == "csv"}
    got_c = Counter((r.merchant_id, r.path, r.row_no, tuple(r.cells))
                    for r in jobs_statements.statement_csv_rows(spark, tables).collect())
    assert got_c == Counter((m, p, n, tuple(c)) for p, (m, rows) in csvs.items() for n, c in rows)

    pull = max(f["statement_date"] for f in files) + dt.timedelta(days=1)
    day = pull - dt.timedelta(days=1)
    want = Counter()
    for f in files:
        if f["statement_date"] != day:
            continue
        if f["format"] == "csv":
            for n, c in _csv_rows(f["content"]):
                want[(f["merchant_id"], f["path"], n, tuple(c))] += 1
        elif members[f["path"]][0] == "ok":
            for _, pos, c in sheets[f["path"]]:
                if pos > 1 and len(c) >= 16 and c[0] != "终端号":
                    want[(f["merchant_id"], f["path"], pos, tuple(c))] += 1
    got_i = Counter((r.merchant_id, r.path, r.row_no, tuple(r.cells))
                    for r in jobs_statements.ingest_statements(spark, tables, pull).collect())
    assert got_i == want

    csv_pull = max(f["statement_date"] for f in files if f["format"] == "csv") + dt.timedelta(days=1)
    lo = dt.datetime.combine(csv_pull - dt.timedelta(days=1), dt.time())
    hi = dt.datetime.combine(csv_pull, dt.time())
    want_w = set()
    for p, (_, rows) in csvs.items():
        for n, c in rows:
            first = (c[0] or "").strip()
            if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", first):
                try:
                    t = dt.datetime.strptime(first, "%Y-%m-%d %H:%M:%S")
                except ValueError:
                    continue
                if lo <= t < hi:
                    want_w.add((p, n, t))
    got_w = {(r.path, r.row_no, r.trade_time) for r in jobs_statements.statement_window(spark, tables).collect()}
    assert got_w == want_w and want_w
