"""Reconciliation reports over ``check_staged``, ``pay_ledger`` and ``refund_ledger``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from settlekit.operators.aggregates import lower_median
from settlekit.operators.dedup import keep_latest
from settlekit.plans import reconcile as plan
from settlekit.sources.tables import read_table

STAGED = "check_staged"
PAY_LEDGER = "pay_ledger"
REFUND_LEDGER = "refund_ledger"

# Defaults for a checking run when the caller does not name one.
DEFAULT_CHECKING_ID = 1
DEFAULT_RUN_TIME = dt.datetime(2024, 3, 15, 0, 0, 0)


def _staged(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, STAGED)


def _verdicts(spark: SparkSession, tables: str) -> DataFrame:
    staged = _staged(spark, tables)
    return plan.reconcile_payments(staged, read_table(spark, tables, PAY_LEDGER)).unionByName(
        plan.reconcile_refunds(staged, read_table(spark, tables, REFUND_LEDGER)))


def reconcile_payments(spark: SparkSession, tables: str,
                       execute_date: int | None = None) -> DataFrame:
    """One verdict per unchecked payment statement row."""
    return plan.reconcile_payments(_staged(spark, tables), read_table(spark, tables, PAY_LEDGER),
                                   execute_date)


def reconcile_refunds(spark: SparkSession, tables: str,
                      execute_date: int | None = None) -> DataFrame:
    """One verdict per unchecked refund statement row."""
    return plan.reconcile_refunds(_staged(spark, tables),
                                  read_table(spark, tables, REFUND_LEDGER), execute_date)


def check_result_records(spark: SparkSession, tables: str,
                         checking_id: int = DEFAULT_CHECKING_ID,
                         run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Check records of one payment checking run."""
    details = plan.verdict_details(_staged(spark, tables), read_table(spark, tables, PAY_LEDGER),
                                   plan.PAYMENTS)
    return plan.check_records(details, plan.PAYMENTS, checking_id, run_time)


def refund_check_records(spark: SparkSession, tables: str,
                         checking_id: int = DEFAULT_CHECKING_ID,
                         run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Check records of one refund checking run."""
    details = plan.verdict_details(_staged(spark, tables),
                                   read_table(spark, tables, REFUND_LEDGER), plan.REFUNDS)
    return plan.check_records(details, plan.REFUNDS, checking_id, run_time)


def reconcile_outcome_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Success and error id lists per source and execute date."""
    return plan.outcome_ids(_verdicts(spark, tables))


def reconcile_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict counts and totals per source, date and reason."""
    return plan.daily_summary(_verdicts(spark, tables))


def verdict_changes(spark: SparkSession, tables: str, payments_seen: int | None = None, refunds_seen: int | None = None) -> DataFrame:
    """Statement rows whose verdict changed since a run that saw the ledgers up to these load orders.

    By default the earlier run saw the first half of each ledger.
    """
    staged, out = _staged(spark, tables), []
    for name, spec, seen in ((PAY_LEDGER, plan.PAYMENTS, payments_seen), (REFUND_LEDGER, plan.REFUNDS, refunds_seen)):
        ledger = read_table(spark, tables, name)
        out.append(plan.verdict_changes(staged, ledger, spec, lower_median(ledger, spec.order) if seen is None else seen))
    return out[0].unionByName(out[1])


def unchecked_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Unchecked and checked staged rows per source and execute date."""
    return plan.unchecked_backlog(_staged(spark, tables))


def ledger_rows_for_statement(spark: SparkSession, tables: str) -> DataFrame:
    """Payment ledger rows named by unchecked payment statement rows."""
    return plan.ledger_rows_for_statement(_staged(spark, tables),
                                          read_table(spark, tables, PAY_LEDGER), plan.PAYMENTS)


def ledger_only_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Payment ledger rows no payment statement row names."""
    return plan.ledger_only_rows(_staged(spark, tables), read_table(spark, tables, PAY_LEDGER),
                                 plan.PAYMENTS)


def ledger_only_refunds(spark: SparkSession, tables: str) -> DataFrame:
    """Refund ledger rows no refund statement row names."""
    return plan.ledger_only_rows(_staged(spark, tables), read_table(spark, tables, REFUND_LEDGER),
                                 plan.REFUNDS)


def ledger_latest_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """The latest loaded payment ledger row per channel serial."""
    return keep_latest(read_table(spark, tables, PAY_LEDGER), ["third_serial"], ["seq"])


def ledger_duplicate_serials(spark: SparkSession, tables: str) -> DataFrame:
    """Payment serials loaded more than once."""
    return plan.duplicate_ledger_keys(read_table(spark, tables, PAY_LEDGER), plan.PAYMENTS)


def duplicate_statement_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Match keys on more than one staged row of a source."""
    return plan.duplicate_statement_keys(_staged(spark, tables))


def staged_page(spark: SparkSession, tables: str, number: int = 0, size: int = 1000,
                after: int | None = None) -> DataFrame:
    """One page of unchecked payment statement rows in id order; ``after`` continues from an id."""
    return plan.staged_page(_staged(spark, tables), number, size, after=after)


def table_preview(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The first staged rows in id order."""
    return plan.staged_preview(_staged(spark, tables), n)
