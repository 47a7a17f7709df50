"""Landed channel statements → rows of text cells.

Two feeds land files for every merchant and day: zipped workbooks (the
merchant's ``.xlsx`` inside) and GBK CSV exports.  A pull on date ``P``
ingests the statements of the day before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.text import url_file_stem
from settlekit.sources import statements as src

HEADER_FIRST_CELL = "终端号"   # first cell of a workbook header row
MIN_CELLS = 16               # data rows of the workbook feed have 16 cells
_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _date(value: dt.date | str | Column | None) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(None if value is None else str(value)).cast("date")


def files_for_pull(files: DataFrame, pull_date: dt.date | str | Column) -> DataFrame:
    """Files whose statement day is the day before the pull date."""
    return files.where(F.col("statement_date") == F.date_sub(_date(pull_date), 1))


def workbook_member_rows(files: DataFrame) -> DataFrame:
    """Sheet rows of the merchant workbooks that open cleanly."""
    return src.xlsx_rows(files)


def statement_xlsx_rows(files: DataFrame) -> DataFrame:
    """Every row element of each good workbook's first sheet."""
    return workbook_member_rows(files).select("path", "row_no", "cells")


def filter_statement_rows(rows: DataFrame, min_cells: int = MIN_CELLS,
                          header: str = HEADER_FIRST_CELL) -> DataFrame:
    """Drop rows narrower than ``min_cells`` and header rows (NULL first cell stays)."""
    first = F.get(F.col("cells"), 0)
    return rows.where((F.size("cells") >= min_cells) & ~F.coalesce(first == header, F.lit(False)))


def ingest_statements(files: DataFrame, pull_date: dt.date | str | Column) -> DataFrame:
    """All merchants' statement rows for the day before ``pull_date``.

    Workbook rows drop the sheet's first row (a title), header rows and
    short rows (totals); CSV rows drop the file's header line.  Files that cannot
    be read to their end give no rows.  ``row_no``
    is the row's 1-based position in its sheet or file.
    """
    chosen = files_for_pull(files, pull_date)
    sheet = workbook_member_rows(chosen).where(F.col("position") > 1)
    sheet = filter_statement_rows(sheet).select(
        "merchant_id", "path", F.col("position").alias("row_no"), "cells")
    text = src.statement_csv_rows(chosen, readable_only=True)
    return sheet.unionByName(text)


def unreadable_files(files: DataFrame) -> DataFrame:
    """Landed files of any day that cannot be read completely, to be fetched again."""
    return src.unreadable(files)


def window_rows(files: DataFrame, pull_date: dt.date | str | Column) -> DataFrame:
    """CSV rows whose first cell is a time within the day before the pull date, with their merchant."""
    rows = src.statement_csv_rows(files)
    first = F.trim(F.get(F.col("cells"), 0))
    ts = F.when(first.rlike(_TIME_PATTERN), first.try_cast("timestamp_ntz"))
    end = _date(pull_date).cast("timestamp_ntz")
    start = F.date_sub(_date(pull_date), 1).cast("timestamp_ntz")
    return (rows.select("merchant_id", "path", "row_no", ts.alias("trade_time"), "cells")
            .where((F.col("trade_time") >= start) & (F.col("trade_time") < end)))


def statement_window(files: DataFrame, pull_date: dt.date | str | Column) -> DataFrame:
    """CSV rows whose first cell is a time within the day before the pull date."""
    return window_rows(files, pull_date).drop("merchant_id")


def file_stems(files: DataFrame) -> DataFrame:
    """The stem naming each file, as the workbook and the CSV feed derive it."""
    return files.select("path",
                        url_file_stem("path", "_", strip_query=True).alias("workbook_stem"),
                        url_file_stem("path", ".", strip_query=False).alias("csv_stem"))


def missing_files(files: DataFrame) -> DataFrame:
    """(merchant, day) pairs with no landed file, over the observed date span.

    The date span comes from scalar subqueries, so each merchant row expands
    into its own calendar without a cross join.
    """
    first = files.select(F.min("statement_date")).scalar()
    last = files.select(F.max("statement_date")).scalar()
    expected = (files.select("merchant_id").distinct()
                .select("merchant_id",
                        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY")))
                        .alias("statement_date")))
    landed = files.select("merchant_id", "statement_date").distinct()
    return expected.join(landed, ["merchant_id", "statement_date"], "left_anti")
