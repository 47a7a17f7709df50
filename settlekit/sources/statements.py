"""Decoders for landed statement files held as bytes in a table.

``statement_files`` rows carry one landed file each (``path``,
``merchant_id``, ``statement_date``, ``format``, ``content``).  Spark has no
reader for archives or workbooks inside a binary column, so the decoders
run in Python workers: each task decodes its files one at a time and yields
bounded batches of output rows.
Work is parallel across files, and a large CSV file is cut between records so
that its parts are parsed in parallel too; archives are never split.

* ``zip``: an archive holding ``<merchant_id>.xlsx``; the first sheet is
  read with ``zipfile`` and a streaming XML parser (shared strings, inline
  strings, sparse cells).
* ``csv``: GBK text with CRLF lines, comma separated, double-quote quoting.
"""

from __future__ import annotations

import csv
import io
import itertools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.session import ship_package

_MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]*)$")
_OUT_ROWS = 4096  # rows per yielded output batch
#: Bytes of a CSV file that one task parses at a time, about.
PART_BYTES = 8 << 20

MEMBER_SCHEMA = ("path string, merchant_id string, member string, status string, "
                 "size bigint, content binary")
SHEET_ROW_SCHEMA = "merchant_id string, path string, row_no int, position int, cells array<string>"
CSV_ROW_SCHEMA = "merchant_id string, path string, row_no int, cells array<string>"


# ----------------------------------------------------------- archive access

def open_member(content: bytes | None, member: str) -> tuple[str, bytes | None]:
    """(status, bytes) of one archive member: ok, missing_member or bad_archive."""
    if content is None:
        return "bad_archive", None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if member not in archive.namelist():
                return "missing_member", None
            return "ok", archive.read(member)
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, EOFError, ValueError,
            KeyError, RuntimeError, NotImplementedError):
        return "bad_archive", None
    except Exception:  # zlib.error and other decoder failures
        return "bad_archive", None


def extract_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Body for ``_by_file``: ``(path, merchant_id, member, content)`` → member rows."""
    for pdf in batches:
        for path, merchant, member, content in zip(pdf["path"], pdf["merchant_id"],
                                                   pdf["member"], pdf["content"]):
            status, data = open_member(content, member)
            yield pd.DataFrame([(path, merchant, member, status,
                                 len(data) if data is not None else None, data)],
                               columns=["path", "merchant_id", "member", "status", "size", "content"])


# ---------------------------------------------------------------- workbook

def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    """Path of the first sheet listed in the workbook, via its relationships."""
    names = set(book.namelist())
    try:
        wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
        sheet = wb.find(f"{_MAIN_NS}sheets/{_MAIN_NS}sheet")
        rid = sheet.get(f"{_REL_NS}id") if sheet is not None else None
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target", "")
                path = (target.lstrip("/") if target.startswith("/")
                        else posixpath.normpath(posixpath.join("xl", target)))
                if path in names:
                    return path
    except (KeyError, ElementTree.ParseError):
        pass
    sheets = sorted(n for n in names if re.match(r"^xl/worksheets/sheet[0-9]+\.xml$", n))
    if not sheets:
        raise KeyError("workbook has no worksheet")
    return min(sheets, key=lambda n: int(re.findall(r"[0-9]+", n)[-1]))


def _plain_text(element) -> str:
    """The text of a string element, without the phonetic runs beside it."""
    runs = [element, *element.findall(f"{_MAIN_NS}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN_NS}t"))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    strings = []
    with book.open("xl/sharedStrings.xml") as fh:
        for _, el in ElementTree.iterparse(fh):
            if el.tag == f"{_MAIN_NS}si":
                strings.append(_plain_text(el))
                el.clear()
    return strings


def sheet_rows(workbook: bytes) -> Iterator[tuple[int, int, list]]:
    """(row number, position, cells) of each row element of the first sheet.

    Cells are placed by column letter; gaps are None; numbers are the text
    as stored.  Rows are streamed with ``iterparse`` and cleared as they go.
    """
    with zipfile.ZipFile(io.BytesIO(workbook)) as book:
        shared = _shared_strings(book)
        with book.open(_first_sheet_path(book)) as fh:
            position = 0
            for _, el in ElementTree.iterparse(fh):
                if el.tag != f"{_MAIN_NS}row":
                    continue
                position += 1
                cells: dict[int, str | None] = {}
                next_col = 0
                for c in el.iter(f"{_MAIN_NS}c"):
                    m = _CELL_REF.match(c.get("r", ""))
                    col = _column_index(m.group(1)) if m else next_col
                    next_col = col + 1
                    kind = c.get("t")
                    if kind == "inlineStr":
                        is_el = c.find(f"{_MAIN_NS}is")
                        value = (None if is_el is None else
                                 _plain_text(is_el))
                    else:
                        v = c.find(f"{_MAIN_NS}v")
                        value = None if v is None else (v.text or "")
                        if kind == "s" and value is not None:
                            value = shared[int(value)]
                    cells[col] = value
                width = max(cells) + 1 if cells else 0
                row = [cells.get(i) for i in range(width)]
                r = el.get("r")
                yield (int(r) if r and r.isdigit() else position), position, row
                el.clear()


def readable_workbook(workbook: bytes) -> bool:
    """Whether the first sheet can be read to its end."""
    try:
        for _ in sheet_rows(workbook):
            pass
    except (zipfile.BadZipFile, zlib.error, KeyError, ElementTree.ParseError, ValueError, IndexError,
            OSError, EOFError, RuntimeError, NotImplementedError, TypeError):
        return False
    return True


_SHEET_COLUMNS = ["merchant_id", "path", "row_no", "position", "cells"]


def workbook_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(merchant_id, path, content)`` of workbooks → sheet rows.

    A workbook that cannot be read to its end yields no rows: it is decoded
    once to see that, and again to pass its rows on a few at a time.
    """
    for pdf in batches:
        for merchant, path, content in zip(pdf["merchant_id"], pdf["path"], pdf["content"]):
            out = []
            if not readable_workbook(content):
                continue
            for row_no, position, cells in sheet_rows(content):
                out.append((merchant, path, row_no, position, cells))
                if len(out) >= _OUT_ROWS:
                    yield pd.DataFrame(out, columns=_SHEET_COLUMNS)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=_SHEET_COLUMNS)


def member_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Body for ``_by_file``: as ``extract_members``, → sheet rows of the workbooks that open cleanly."""
    return workbook_rows(member[member["status"] == "ok"] for member in extract_members(batches))


# --------------------------------------------------------------------- CSV

def csv_records(content: bytes, charset: str = "gbk", delimiter: str = ",",
                quote: str = '"') -> Iterator[tuple[int, list]]:
    """(1-based number of the line it starts on, cells) of each record; empty fields are None."""
    csv.field_size_limit(1 << 31)  # a long field is no fault
    text = content.decode(charset, errors="replace")
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, quotechar=quote,
                        doublequote=True, strict=False)
    line = 1
    for fields in reader:
        start, line = line, reader.line_num + 1
        yield start, [f if f != "" else None for f in fields] if fields else [None]


# A field's opening quote stands at its very start; what follows up to the closing quote holds only doubled ones.
_OPENING_QUOTE = re.compile(rb'''(?:\A|(?<=[,\r\n]))"''')
_QUOTED = re.compile(rb'''[^"]*+(?:""[^"]*+)*+"''')


class OpenQuoteError(ValueError):
    """A quoted field runs to the end of its file."""


def record_ends(content: bytes, at_least: int) -> Iterator[int]:
    """Where records end with a line feed, each ``at_least`` bytes or more after the one before.

    Only quotes are looked for, which is much faster than parsing.  Raises
    OpenQuoteError at the end where a quote is never closed.
    """
    at, wanted = 0, at_least
    while True:
        quote = _OPENING_QUOTE.search(content, at)
        stop = quote.start() if quote else len(content)
        while (end := content.find(b"\n", max(at, wanted - 1), stop)) >= 0:
            yield end + 1
            wanted = end + 1 + at_least
        if not quote:
            return
        closed = _QUOTED.match(content, quote.end())
        if not closed:
            raise OpenQuoteError
        at = closed.end()


def _csv_parts(content: bytes, part_bytes: int) -> Iterator[tuple[int, bytes]]:
    """(lines before it, bytes) of parts of a file that hold whole records; an open quote's record is the last."""
    start = lines = 0
    try:
        for end in record_ends(content, part_bytes):
            part = content[start:end]
            yield lines, part
            start, lines = end, lines + part.count(b"\n") + part.count(b"\r") - part.count(b"\r\n")
    except OpenQuoteError:
        pass
    if start < len(content):
        yield lines, content[start:]


def _cut(charset: str, part_bytes: int, readable_only: bool):
    """mapInPandas body factory: ``(merchant_id, path, content)`` of files → of their parts, with ``lines`` before each."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for merchant, path, content in zip(pdf["merchant_id"], pdf["path"], pdf["content"]):
                if readable_only and csv_fault(content, charset):
                    continue
                for lines, part in _csv_parts(content or b"", part_bytes):
                    yield pd.DataFrame({"merchant_id": [merchant], "path": [path], "lines": [lines], "content": [part]})
    return run


def _parse(charset: str, skip_rows: int):
    """mapInPandas body factory: parts of files → text rows, without the first ``skip_rows`` of each file."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["merchant_id", "path", "row_no", "cells"]
        for pdf in batches:
            for merchant, path, lines, content in zip(pdf["merchant_id"], pdf["path"], pdf["lines"], pdf["content"]):
                out = []
                for n, cells in itertools.islice(csv_records(content, charset), 0 if lines else skip_rows, None):
                    out.append((merchant, path, lines + n, cells))
                    if len(out) >= _OUT_ROWS:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=columns)
    return run


# ------------------------------------------------------------------ faults

def csv_fault(content: bytes | None, charset: str = "gbk") -> str | None:
    """Why a CSV file cannot be read to its end, or None."""
    try:
        (content or b"").decode(charset)
        for _ in record_ends(content or b"", 1 << 62):
            pass
    except UnicodeDecodeError:
        return "bad_text"
    except OpenQuoteError:
        return "open_quote"
    return None


def file_fault(form: str, merchant_id: str, content: bytes | None, charset: str = "gbk") -> str | None:
    """Why a landed file cannot be read to its end, or None."""
    if form == "zip":
        status, workbook = open_member(content, f"{merchant_id}.xlsx")
        return status if status != "ok" else None if readable_workbook(workbook) else "bad_workbook"
    return csv_fault(content, charset) if form == "csv" else "unknown_format"


def _faults(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        reasons = [file_fault(*file) for file in zip(pdf["format"], pdf["merchant_id"], pdf["content"])]
        out = pdf.drop(columns="content").assign(reason=reasons)
        yield out[out["reason"].notna()]


# ------------------------------------------------------------ DataFrame API

def unreadable(files: DataFrame) -> DataFrame:
    """Every file that cannot be read to its end, with the reason."""
    ship_package(files.sparkSession)
    return files.select("path", "merchant_id", "statement_date", "format", "content").mapInPandas(
        _faults, "path string, merchant_id string, statement_date date, format string, reason string")


def _by_file(files: DataFrame, read, schema: str) -> DataFrame:
    """What ``read`` makes of each file.

    Rows of one path are a group of their own, so a Python worker holds one
    file at a time, however many a task has.
    """
    ship_package(files.sparkSession)
    return files.groupBy("path").applyInPandas(read, schema)


def _archives(files: DataFrame, member: F.Column | None) -> DataFrame:
    member = member if member is not None else F.concat(F.col("merchant_id"), F.lit(".xlsx"))
    return files.where(F.col("format") == F.lit("zip")).select(
        "path", "merchant_id", member.alias("member"), "content")


def zip_members(files: DataFrame, member: F.Column | None = None) -> DataFrame:
    """Open each ``zip`` file and pull out ``<merchant_id>.xlsx`` (or ``member``)."""
    return _by_file(_archives(files, member), extract_members, MEMBER_SCHEMA)


def xlsx_rows(files: DataFrame, member: F.Column | None = None) -> DataFrame:
    """Rows of the first sheet of the workbook that ``zip_members`` finds in each file.

    Output: ``merchant_id, path, row_no`` (sheet row number), ``position``
    (1-based row element order) and ``cells``.
    """
    return _by_file(_archives(files, member), member_rows, SHEET_ROW_SCHEMA)


def statement_csv_rows(files: DataFrame, charset: str = "gbk", skip_rows: int = 1, readable_only: bool = False,
                       part_bytes: int = PART_BYTES) -> DataFrame:
    """Text rows of every ``csv`` file, header line dropped.

    Files over ``part_bytes`` are cut between records, and their parts are dealt
    to other tasks.  ``charset`` must write ASCII characters as single bytes, and
    the ``skip_rows`` first records must lie in the first part.  With
    ``readable_only``, files that cannot be read to their end give no rows.
    """
    ship_package(files.sparkSession)
    csvs = files.where(F.col("format") == F.lit("csv")).select("merchant_id", "path", "content")
    cut, parse = _cut(charset, part_bytes, readable_only), _parse(charset, skip_rows)
    large = F.coalesce(F.octet_length("content") > part_bytes, F.lit(False))
    whole = csvs.where(~large).mapInPandas(lambda batches: parse(cut(batches)), CSV_ROW_SCHEMA)
    parts = csvs.where(large).mapInPandas(cut, "merchant_id string, path string, lines int, content binary")
    return whole.unionByName(parts.repartition("path", "lines").mapInPandas(parse, CSV_ROW_SCHEMA))
