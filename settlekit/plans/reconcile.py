"""Reconciliation of channel statements against our payment and refund ledgers.

Statement rows are staged in one table (``check_staged``: id, source id,
execute date, match key, JSON ``data`` with the channel's ``amount``, and a
``checked`` flag).  Each unchecked row of a source gets exactly one verdict
against the ledger row with the same key; the first rule that holds wins:

1. ``bad_payload``: ``data`` is not a JSON object, or its amount is neither
   a number, numeric text, null nor ``''``;
2. ``amount_missing``: the amount is absent, null or ``''``;
3. ``ledger_missing``: the key is NULL or has no ledger row;
4. ``ledger_amount_missing``: the ledger row's cents are NULL;
5. ``matched``: amount equals cents / 100 exactly (no tolerance, signs as
   given);
6. ``amount_mismatch`` otherwise.

Duplicate ledger rows of a key are resolved first: the row loaded last
(greatest ``seq``) wins.  The check is one-way: ledger rows without a
statement row get no verdict (see :func:`ledger_only_rows`).  Amounts are
compared as ``decimal(38,18)``; binary floating point would make ``1.005``
equal ``1.01`` after rounding.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.json_doc import parse_text_fields
from settlekit.functions.money import cents_to_amount
from settlekit.operators.dedup import keep_latest
from settlekit.operators.lookups import lookup, rows_with_keys, rows_without_keys
from settlekit.operators.paging import page, page_after, preview
from settlekit.operators.projection import project_rename

AMOUNT_TYPE = "decimal(38,18)"
# Digits that AMOUNT_TYPE would round away; no ledger amount has them.
_BEYOND = r"\.[0-9]{18}[0-9]*[1-9]"

VERDICT_COLUMNS = ["id", "data_source_id", "execute_date", "match_key_value", "amount",
                   "ledger_amount", "order_no", "result", "reason"]

# Messages stored in check records, by verdict reason.
ERROR_MESSAGES = {
    "amount_missing": "三方渠道金额为空",
    "ledger_missing": "我方数据为空",
    "amount_mismatch": "金额不等",
    "bad_payload": "statement data is not a JSON object with a readable amount",
    "ledger_amount_missing": "ledger amount is empty",
}


@dataclass(frozen=True)
class Ledger:
    """How one ledger maps onto the common reconciliation shape."""

    source_id: int      # data_source_id of its statement rows
    key: str            # column matched against the statement's match key
    cents: str          # amount in cents
    order_no: str       # order number shown in check records
    order: str = "seq"  # load order; the greatest wins among duplicates


PAYMENTS = Ledger(source_id=3101, key="third_serial", cents="channel_actual_amount",
                  order_no="pay_num")
REFUNDS = Ledger(source_id=3102, key="refund_sub_no", cents="refund_amount",
                 order_no="refund_channel_settle_no")


def unchecked_rows(staged: DataFrame, source_id: int, execute_date: int | None = None) -> DataFrame:
    """Staged rows of one source not yet checked, optionally of one date.

    Plain column predicates, so they reach the Parquet reader as pushed
    filters.
    """
    cond = (F.col("data_source_id") == F.lit(source_id)) & (F.col("checked") == F.lit(False))
    if execute_date is not None:
        cond = cond & (F.col("execute_date") == F.lit(execute_date))
    return staged.where(cond)


def statement_amount(data: Column) -> tuple[Column, Column, Column]:
    """(is_object, amount text, amount) of a statement's JSON payload; the amount has 18 decimals."""
    parsed, is_object = parse_text_fields(data, ["amount"])
    return is_object, parsed["amount"], parsed["amount"].try_cast(AMOUNT_TYPE)


def latest_ledger(ledger: DataFrame, spec: Ledger) -> DataFrame:
    """One ledger row per key: the one with the greatest load order."""
    return keep_latest(ledger.select(spec.key, spec.cents, spec.order_no, spec.order),
                       [spec.key], [spec.order])


def common_ledger(ledger: DataFrame, spec: Ledger) -> DataFrame:
    """A ledger in the shared shape ``(match_key, cents, order_no, load_order)``."""
    return project_rename(ledger, {spec.key: "match_key", spec.cents: "cents",
                                   spec.order_no: "order_no", spec.order: "load_order"})


def verdict_details(staged: DataFrame, ledger: DataFrame, spec: Ledger,
                    execute_date: int | None = None, *, only_unchecked: bool = True,
                    ledger_is_latest: bool = False) -> DataFrame:
    """Verdict columns plus the inputs a check record needs.

    Extra columns: ``data``, ``is_object``, ``ledger_found``, ``ledger_key``.
    With ``ledger_is_latest`` the ledger is already one row per key (for
    example a table written by :func:`latest_ledger`) and is used as given.
    """
    rows = (unchecked_rows(staged, spec.source_id, execute_date) if only_unchecked
            else staged)
    rows = rows.select("id", "data_source_id", "execute_date", "match_key_value", "data")
    kept = ledger if ledger_is_latest else latest_ledger(ledger, spec)
    looked = lookup(rows, kept, ["match_key_value"], [spec.key],
                    "l_", [spec.key, spec.cents, spec.order_no])
    is_obj, text, amount = statement_amount(F.col("data"))
    with_amount = looked.select("*", is_obj.alias("is_object"), text.alias("amount_text"),
                                amount.alias("amount_exact"))
    ledger_amount = F.when(F.col("l_found"), cents_to_amount(F.col(f"l_{spec.cents}")))
    reason = (F.when(~F.col("is_object"), F.lit("bad_payload"))
              .when(F.col("amount_text").isNull() | (F.col("amount_text") == ""),
                    F.lit("amount_missing"))
              .when(F.col("amount_exact").isNull(), F.lit("bad_payload"))
              .when(~F.col("l_found"), F.lit("ledger_missing"))
              .when(F.col(f"l_{spec.cents}").isNull(), F.lit("ledger_amount_missing"))
              .when((F.col("amount_exact") == ledger_amount) & ~F.col("amount_text").rlike(_BEYOND), F.lit("matched"))
              .otherwise(F.lit("amount_mismatch")))
    return with_amount.select(
        "id", "data_source_id", "execute_date", "match_key_value",
        F.when(F.col("is_object"), F.col("amount_exact")).alias("amount"),
        ledger_amount.alias("ledger_amount"),
        F.when(F.col("l_found"), F.col(f"l_{spec.order_no}")).alias("order_no"),
        F.when(reason == "matched", F.lit(1)).otherwise(F.lit(0)).alias("result"),
        reason.alias("reason"),
        "data", "is_object", F.col("l_found").alias("ledger_found"),
        F.col(f"l_{spec.key}").alias("ledger_key"))


def reconcile(staged: DataFrame, ledger: DataFrame, spec: Ledger,
              execute_date: int | None = None, *, ledger_is_latest: bool = False) -> DataFrame:
    """One verdict per unchecked statement row of the ledger's source."""
    return verdict_details(staged, ledger, spec, execute_date,
                           ledger_is_latest=ledger_is_latest).select(*VERDICT_COLUMNS)


def reconcile_payments(staged: DataFrame, payments: DataFrame,
                       execute_date: int | None = None) -> DataFrame:
    return reconcile(staged, payments, PAYMENTS, execute_date)


def reconcile_refunds(staged: DataFrame, refunds: DataFrame,
                      execute_date: int | None = None) -> DataFrame:
    return reconcile(staged, refunds, REFUNDS, execute_date)


def verdict_changes(staged: DataFrame, ledger: DataFrame, spec: Ledger, seen: int | None) -> DataFrame:
    """Rows whose verdict changed through ledger rows loaded after ``seen``, the greatest load order of an earlier run.

    Only keys that were loaded since can change a verdict, so both runs check
    just their statement rows.
    """
    fresh = ledger.where(F.col(spec.order) > F.lit(seen)).select(F.col(spec.key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    rows = rows_with_keys(unchecked_rows(staged, spec.source_id), fresh, F.col("match_key_value") == F.col("__key"))
    after = rows_with_keys(ledger, fresh, F.col(spec.key) == F.col("__key"))
    same = ["id", "data_source_id", "execute_date", "match_key_value", "data"]
    old, new = (verdict_details(rows, own, spec).select(*same, F.struct("reason", "ledger_amount").alias(name))
                for own, name in ((after.where(F.col(spec.order) <= F.lit(seen)), "old"), (after, "new")))
    # one key is the row's own number, so that rows without a date or payload meet too
    old = old.distinct().select(*(F.col(c).alias(f"__{c}") for c in same), "old")
    both = new.join(old, (F.col("id") == F.col("__id")) & F.col("execute_date").eqNullSafe(F.col("__execute_date"))
                    & F.col("match_key_value").eqNullSafe(F.col("__match_key_value")) & F.col("data").eqNullSafe(F.col("__data")))
    return both.where(F.col("old.reason") != F.col("new.reason")).select(
        "id", "data_source_id", "execute_date", "match_key_value", F.col("old.reason").alias("old_reason"), F.col("new.reason").alias("new_reason"),
        F.col("old.ledger_amount").alias("old_ledger_amount"), F.col("new.ledger_amount").alias("new_ledger_amount"))


def check_records(details: DataFrame, spec: Ledger, checking_id: int, run_time: dt.datetime,
                  target_source_id: int | None = None) -> DataFrame:
    """Stored check records for one checking run, one per verdict.

    Both sides are JSON arrays: the statement's data object (``[{}]`` when it
    is not an object) and ``{amount: cents / 100, <key>, orderNo}`` of the
    kept ledger row (``[{}]`` when there is none).
    """
    if checking_id is None or run_time is None:
        raise ValueError("checking_id and run_time are required")
    target_source_id = spec.source_id if target_source_id is None else target_source_id
    statement_json = F.when(F.col("is_object"),
                            F.concat(F.lit("["), F.trim("data"), F.lit("]")))
    ledger_json = F.when(F.col("ledger_found"), F.to_json(F.array(F.struct(
        F.col("ledger_amount").alias("amount"), F.col("ledger_key").alias(spec.key),
        F.col("order_no").alias("orderNo"))), {"ignoreNullFields": "false"}))
    error = F.lit(None).cast("string")
    for reason, message in ERROR_MESSAGES.items():
        error = F.when(F.col("reason") == reason, F.lit(message)).otherwise(error)
    # From text, so the wall-clock time does not depend on any time zone.
    ts = F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return details.select(
        F.lit(checking_id).cast("bigint").alias("checking_id"),
        F.coalesce(statement_json, F.lit("[{}]")).alias("data_source_data"),
        F.col("data_source_id").cast("bigint").alias("data_source_id"),
        F.col("result").cast("int").alias("result"),
        error.alias("error"),
        F.coalesce(ledger_json, F.lit("[{}]")).alias("target_data_source_data"),
        F.lit(target_source_id).cast("bigint").alias("target_data_source_id"),
        ts.alias("create_time"), ts.alias("edit_time"),
        F.lit(False).alias("is_fixed"),
        F.lit(0).cast("tinyint").alias("is_deleted"))


def outcome_ids(verdicts: DataFrame) -> DataFrame:
    """Ascending success and error id lists per source and execute date.

    The lists are what the checking host receives: one array per group.
    ``collect_list`` combines map-side, but a group's array is one value, so
    for very large days use :func:`outcome_id_pages`.
    """
    return (verdicts.groupBy("data_source_id", "execute_date")
            .agg(F.sort_array(F.collect_list(F.when(F.col("result") == 1, F.col("id"))))
                 .alias("success_ids"),
                 F.sort_array(F.collect_list(F.when(F.col("result") == 0, F.col("id"))))
                 .alias("error_ids")))


def outcome_id_pages(verdicts: DataFrame, page_size: int = 1000) -> DataFrame:
    """Success and error ids in bounded pages: (source, date, outcome, page, ids).

    Statement ids are unique, so cutting the id range into blocks of
    ``page_size`` values gives pages of at most ``page_size`` ids without
    ranking rows; no group is gathered into one task, and each page is an
    ordinary grouped ``collect_list``.
    """
    if page_size <= 0:
        raise ValueError("page_size must be positive")
    outcome = F.when(F.col("result") == 1, F.lit("success")).otherwise(F.lit("error"))
    keyed = verdicts.select("data_source_id", "execute_date", outcome.alias("outcome"), "id",
                            F.floor(F.col("id") / F.lit(page_size)).alias("page_no"))
    return (keyed.groupBy("data_source_id", "execute_date", "outcome", "page_no")
            .agg(F.sort_array(F.collect_list("id")).alias("ids")))


def daily_summary(verdicts: DataFrame) -> DataFrame:
    """Count and exact totals per source, execute date and reason."""
    return (verdicts.groupBy("data_source_id", "execute_date", "reason")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("amount").cast(AMOUNT_TYPE).alias("statement_total"),
                 F.sum("ledger_amount").cast(AMOUNT_TYPE).alias("ledger_total")))


def unchecked_backlog(staged: DataFrame) -> DataFrame:
    """Rows waiting for checking and rows already checked, per source and date."""
    return (staged.groupBy("data_source_id", "execute_date")
            .agg(F.sum(F.when(~F.col("checked"), 1).otherwise(0)).cast("bigint")
                 .alias("n_unchecked"),
                 F.sum(F.when(F.col("checked"), 1).otherwise(0)).cast("bigint")
                 .alias("n_checked")))


def ledger_rows_for_statement(staged: DataFrame, ledger: DataFrame, spec: Ledger) -> DataFrame:
    """Ledger rows whose key occurs among the source's unchecked statement rows."""
    keys = (unchecked_rows(staged, spec.source_id)
            .select(F.col("match_key_value").alias("__key")).where(F.col("__key").isNotNull()))
    return rows_with_keys(ledger, keys, F.col(spec.key) == F.col("__key"))


def ledger_only_rows(staged: DataFrame, ledger: DataFrame, spec: Ledger) -> DataFrame:
    """Ledger rows that no statement row of the source names (any state or date)."""
    keys = (staged.where(F.col("data_source_id") == F.lit(spec.source_id))
            .select(F.col("match_key_value").alias("__key")).where(F.col("__key").isNotNull()))
    return rows_without_keys(ledger, keys, F.col(spec.key) == F.col("__key"))


def duplicate_ledger_keys(ledger: DataFrame, spec: Ledger) -> DataFrame:
    """Keys loaded more than once, with their amounts in load order."""
    key, cents, order = spec.key, spec.cents, spec.order
    grouped = ledger.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.countDistinct(cents)
         + F.max(F.when(F.col(cents).isNull(), 1).otherwise(0))).cast("bigint").alias("n_amounts"),
        F.max_by(cents, order).alias("latest_amount"),
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"),
                                             F.col(cents).alias("a")))).alias("pairs"))
    return (grouped.where(F.col("n_rows") >= 2)
            .select(key, "n_rows", "n_amounts", "latest_amount",
                    F.transform("pairs", lambda p: p["a"]).alias("amounts")))


def duplicate_statement_keys(staged: DataFrame) -> DataFrame:
    """Non-NULL match keys on two or more staged rows of a source."""
    return (staged.where(F.col("match_key_value").isNotNull())
            .groupBy("data_source_id", "match_key_value")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("n_rows") >= 2))


def staged_page(staged: DataFrame, number: int = 0, size: int = 1000,
                source_id: int = PAYMENTS.source_id, after: int | None = None) -> DataFrame:
    """One page of a source's unchecked rows in id order, by number or after the last id seen."""
    rows = unchecked_rows(staged, source_id)
    return page(rows, ["id"], number, size) if after is None else page_after(rows, "id", after, size)


def staged_preview(staged: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` staged rows with the smallest ids."""
    return preview(staged, ["id"], n)


def checking_run(staged: DataFrame, ledger: DataFrame, spec: Ledger, checking_id: int,
                 run_time: dt.datetime, records_path: str, work_path: str,
                 execute_date: int | None = None) -> DataFrame:
    """One checking run: verdicts, stored check records and the id lists.

    The verdicts (with the inputs a record needs) are computed once and
    written to ``work_path``; the check records are appended to
    ``records_path`` from that table, and the success and error id lists
    per source and execute date are returned from it too, so the ledger join
    is not recomputed for each output.
    """
    details = verdict_details(staged, ledger, spec, execute_date)
    details.write.mode("errorifexists").parquet(work_path)
    stored = staged.sparkSession.read.parquet(work_path)
    check_records(stored, spec, checking_id, run_time).write.mode("append").parquet(records_path)
    return outcome_ids(stored)
