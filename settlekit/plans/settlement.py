"""From landed statement files straight to settlement totals and ledger verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.json_doc import parse_text_fields
from settlekit.functions.money import cents_to_amount
from settlekit.operators.lookups import lookup
from settlekit.plans import statements
from settlekit.plans.gateway import requests
from settlekit.plans.reconcile import AMOUNT_TYPE, PAYMENTS, latest_ledger
from settlekit.sources import statements as src

# First cells of workbook rows that hold no transaction: repeated headers and totals.
NO_TRANSACTION = [statements.HEADER_FIRST_CELL, "合计"]
PAYMENT_TYPE, SUCCESS = "支付", "成功"

SETTLED_COLUMNS = ["merchant_id", "path", "row_no", "serial", "amount", "ledger_amount", "order_no", "reason"]


def _cell(number: int) -> Column:
    """A row's cell, counted from 1; NULL where the row is shorter."""
    return F.get("cells", F.lit(number - 1))


def statement_totals(files: DataFrame) -> DataFrame:
    """Rows, amount and fee per merchant, day, format, transaction type and status.

    Files of one merchant and day are added up together, so while they are
    decoded the day stands in for the path of each row's file.
    """
    days = files.withColumn("path", F.col("statement_date").cast("string"))
    sheets = (statements.workbook_member_rows(days)
              .where((F.col("position") > 1) & ~F.coalesce(_cell(1).isin(NO_TRANSACTION), F.lit(False)))
              .select("merchant_id", "path", F.lit("zip").alias("format"), _cell(5).alias("trade_type"),
                      F.lit(None).cast("string").alias("trade_status"), _cell(7).alias("amount"), _cell(8).alias("fee")))
    texts = src.statement_csv_rows(days, readable_only=True).select(
        "merchant_id", "path", F.lit("csv").alias("format"), _cell(4).alias("trade_type"),
        _cell(5).alias("trade_status"), _cell(6).alias("amount"), _cell(8).alias("fee"))
    total = [F.sum(F.col(c).try_cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE).alias(c) for c in ("amount", "fee")]
    return (sheets.unionByName(texts)
            .groupBy("merchant_id", F.col("path").cast("date").alias("statement_date"), "format", "trade_type", "trade_status")
            .agg(F.count("*").alias("n_rows"), *total))


def landed_payment_details(files: DataFrame, ledger: DataFrame, pull_date: dt.date | str | Column) -> DataFrame:
    """A verdict for every successful payment in the CSV statements of a pull.

    Has :data:`SETTLED_COLUMNS` and what ``reconcile.check_records`` needs.
    """
    paid = (statements.window_rows(files, pull_date)
            .where((_cell(4) == PAYMENT_TYPE) & (_cell(5) == SUCCESS))
            .select("merchant_id", "path", "row_no", _cell(2).alias("serial"), _cell(6).alias("amount_text")))
    found = lookup(paid, latest_ledger(ledger, PAYMENTS), ["serial"], [PAYMENTS.key], "l_",
                   [PAYMENTS.key, PAYMENTS.cents, PAYMENTS.order_no])
    amount, owed = F.col("amount_text").try_cast(AMOUNT_TYPE), cents_to_amount(f"l_{PAYMENTS.cents}")
    reason = (F.when(F.col("amount_text").isNull(), F.lit("amount_missing"))
              .when(amount.isNull(), F.lit("bad_payload"))
              .when(~F.col("l_found"), F.lit("ledger_missing"))
              .when(owed.isNull(), F.lit("ledger_amount_missing"))
              .when(amount == owed, F.lit("matched"))
              .otherwise(F.lit("amount_mismatch")))
    data = F.to_json(F.struct("merchant_id", "serial", F.col("amount_text").alias("amount")), {"ignoreNullFields": "false"})
    return found.select(
        "merchant_id", "path", "row_no", "serial", amount.alias("amount"), owed.alias("ledger_amount"),
        F.col(f"l_{PAYMENTS.order_no}").alias("order_no"), reason.alias("reason"),
        F.lit(PAYMENTS.source_id).alias("data_source_id"), (reason == "matched").cast("int").alias("result"),
        data.alias("data"), F.lit(True).alias("is_object"), F.col("l_found").alias("ledger_found"),
        F.col(f"l_{PAYMENTS.key}").alias("ledger_key"))


def day_close(files: DataFrame, unreadable: DataFrame, verdicts: DataFrame, day: dt.date | None) -> DataFrame:
    """Per merchant: the day's files, those that cannot be read, and its payments against the ledger.

    ``unreadable`` lists the day's unreadable files and ``verdicts`` its payments.
    Every merchant that ever landed a file has a row.  A day is ``complete`` when
    files came, all could be read and every payment matched.
    """
    landed = files.groupBy("merchant_id").agg(F.count_if(F.col("statement_date") == F.lit(day)).alias("n_files"))
    broken = unreadable.groupBy("merchant_id").agg(F.count("*").alias("n_unreadable"))
    matched = F.col("reason") == "matched"
    total = lambda c, name: F.sum(c).cast(AMOUNT_TYPE).alias(name)
    paid = verdicts.groupBy("merchant_id").agg(F.count("*").alias("n_payments"), F.count_if(matched).alias("n_matched"),
                                               total("amount", "amount"), total(F.when(matched, F.col("amount")), "matched_amount"))
    joined = landed.join(broken, "merchant_id", "left").join(paid, "merchant_id", "left").fillna(0, ["n_unreadable", "n_payments", "n_matched"])
    complete = (F.col("n_files") > 0) & (F.col("n_unreadable") == 0) & (F.col("n_matched") == F.col("n_payments"))
    return joined.select("merchant_id", "n_files", "n_unreadable", "n_payments", "n_matched", "amount", "matched_amount", complete.alias("complete"))


def payment_trace(messages: DataFrame, files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every payment order from gateway request over channel statement to ledger, and where it is missing first.

    Payments come from the CSV statements that can be read to their end.  Amounts
    are added exactly; an order number is text and compares as such.
    """
    asked = requests(messages).select(parse_text_fields("body", ["orderNo"])[0]["orderNo"].alias("order_no"), F.col("logged_at").alias("requested_at"),
                                      F.lit(1).alias("request"), F.lit(0).alias("payment"))
    paid = (src.statement_csv_rows(files, readable_only=True).where((_cell(4) == PAYMENT_TYPE) & (_cell(5) == SUCCESS))
            .select(_cell(3).alias("order_no"), _cell(2).alias("serial"), _cell(6).try_cast(AMOUNT_TYPE).alias("amount"),
                    F.lit(0).alias("request"), F.lit(1).alias("payment")))
    booked = lookup(paid, ledger.select(PAYMENTS.key).distinct(), ["serial"], [PAYMENTS.key], "l_", [])
    both = asked.unionByName(booked.drop("serial"), allowMissingColumns=True).where(F.col("order_no").isNotNull())
    orders = both.groupBy("order_no").agg(
        F.min("requested_at").alias("requested_at"), F.sum("request").alias("n_requests"), F.sum("payment").alias("n_payments"),
        F.count_if("l_found").alias("n_booked"), F.sum("amount").cast(AMOUNT_TYPE).alias("paid_amount"))
    state = (F.when(F.col("n_requests") == 0, F.lit("not_requested")).when(F.col("n_payments") == 0, F.lit("not_paid"))
             .when(F.col("n_booked") < F.col("n_payments"), F.lit("not_booked")).otherwise(F.lit("complete")))
    return orders.select("*", state.alias("state"))
