"""Statement-file reports over ``statement_files``.

When ``pull_date`` is omitted it is the day after the latest statement day
present, i.e. the pull that would ingest the newest files.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit import sinks
from settlekit.jobs._common import next_pull
from settlekit.jobs.reconcile import DEFAULT_CHECKING_ID, DEFAULT_RUN_TIME, PAY_LEDGER
from settlekit.plans import reconcile, settlement
from settlekit.plans import statements as plan
from settlekit.session import fresh_path
from settlekit.sources import statements as src
from settlekit.sources.tables import read_table

FILES = "statement_files"


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, FILES)


def _csv_pull(files: DataFrame, pull_date) -> dt.date | None:
    return next_pull(files.where(F.col("format") == "csv"), pull_date)


def ingest_statements(spark: SparkSession, tables: str, pull_date=None) -> DataFrame:
    """Rows of all merchants' statements for the day before the pull date."""
    files = _files(spark, tables)
    return plan.ingest_statements(files, next_pull(files, pull_date))


def statement_csv_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Text rows of every landed CSV statement."""
    return src.statement_csv_rows(_files(spark, tables))


def zip_member_extract(spark: SparkSession, tables: str) -> DataFrame:
    """The merchant's workbook member of every landed archive, with a status."""
    return src.zip_members(_files(spark, tables))


def statement_xlsx_rows(spark: SparkSession, tables: str) -> DataFrame:
    """First-sheet rows of every readable workbook."""
    return plan.statement_xlsx_rows(_files(spark, tables))


def statement_window(spark: SparkSession, tables: str, pull_date=None) -> DataFrame:
    """CSV rows timed within the day before the pull date.

    The default pull date follows the latest CSV statement day.
    """
    files = _files(spark, tables)
    return plan.statement_window(files, _csv_pull(files, pull_date))


def statement_file_stems(spark: SparkSession, tables: str) -> DataFrame:
    """Workbook and CSV file stems of every landed file."""
    return plan.file_stems(_files(spark, tables))


def missing_statement_files(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant and day pairs with no landed file."""
    return plan.missing_files(_files(spark, tables))


def unreadable_statement_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files that cannot be read to their end, each with the reason."""
    return plan.unreadable_files(_files(spark, tables))


def statement_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, amounts and fees per merchant, day, transaction type and status."""
    return settlement.statement_totals(_files(spark, tables))


def payment_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Every payment order from gateway request to ledger, with the first place where it is missing."""
    return settlement.payment_trace(read_table(spark, tables, "gateway_messages"), _files(spark, tables), read_table(spark, tables, PAY_LEDGER))


def settle_landed_payments(spark: SparkSession, tables: str, pull_date=None, target: str | None = None,
                           checking_id: int = DEFAULT_CHECKING_ID,
                           run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Ledger verdicts of a pull's successful CSV payments.

    Publishes three tables together below ``target``, by default a new folder:
    ``verdicts``, ``check_records`` (one per payment) and ``unreadable_files`` (the
    day's files to fetch again).  A target used before gets a new version.  The
    default pull date follows the latest CSV statement day.
    """
    files = _files(spark, tables)
    pull_date = _csv_pull(files, pull_date)
    written = sinks.publish(spark, target or fresh_path(spark, "settled"), {
        "verdicts": lambda _: settlement.landed_payment_details(files, read_table(spark, tables, PAY_LEDGER), pull_date),
        "check_records": lambda done: reconcile.check_records(done["verdicts"], reconcile.PAYMENTS, checking_id, run_time),
        "unreadable_files": lambda _: plan.unreadable_files(plan.files_for_pull(files, pull_date))})
    return written["verdicts"].select(*settlement.SETTLED_COLUMNS)


def settlement_day_close(spark: SparkSession, tables: str, pull_date=None, target: str | None = None) -> DataFrame:
    """Which merchants' files and payments of the day before the pull date are in order.

    Publishes ``verdicts``, ``unreadable_files`` and this ``report`` together in
    the day's folder below ``target``, by default a new folder.  Closing a day
    again replaces that day; other days stay.
    """
    files = _files(spark, tables)
    pull_date = _csv_pull(files, pull_date)
    day = None if pull_date is None else pull_date - dt.timedelta(days=1)
    written = sinks.publish(spark, os.path.join(target or fresh_path(spark, "closed"), f"day={day}"), {
        "verdicts": lambda _: settlement.landed_payment_details(files, read_table(spark, tables, PAY_LEDGER), pull_date)
        .select(*settlement.SETTLED_COLUMNS),
        "unreadable_files": lambda _: plan.unreadable_files(plan.files_for_pull(files, pull_date)),
        "report": lambda done: settlement.day_close(files, done["unreadable_files"], done["verdicts"], day)})
    return written["report"]
