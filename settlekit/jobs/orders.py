"""Order ETL reports over the raw document table ``wms_documents``.

Parameters named ``day`` take a ``yyyyMMdd`` load day; when omitted, the
latest load day present in the raw table is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlekit.jobs._common import latest_value
from settlekit.plans import orders as plan
from settlekit.plans import sales
from settlekit.sources.tables import read_table

RAW = "wms_documents"
ITEM_SKUS = "erp_item_skus"
BUNDLE_SKUS = "erp_combo_skus"


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, RAW)


def _day(raw: DataFrame, day: str | None) -> str:
    return day if day is not None else latest_value(raw, "dayid")


def order_lines(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """The daily order-line table (89 columns plus ``dayid``) for one load day."""
    raw = _raw(spark, tables)
    return plan.order_lines(raw, read_table(spark, tables, BUNDLE_SKUS),
                            read_table(spark, tables, ITEM_SKUS), _day(raw, day))


def latest_order_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Latest version of each sale-order document per warehouse."""
    return plan.latest_documents(_raw(spark, tables))


def order_items_exploded(spark: SparkSession, tables: str) -> DataFrame:
    """One row per item of each sale-order document."""
    return plan.order_items(_raw(spark, tables))


def order_payments_exploded(spark: SparkSession, tables: str) -> DataFrame:
    """One row per payment entry of each sale-order document."""
    return plan.order_payments(_raw(spark, tables))


def order_paid_totals(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """Paid total per order and warehouse for one load day."""
    raw = _raw(spark, tables)
    return plan.order_paid_totals(raw, _day(raw, day))


def sku_dimension(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """Distinct (sku_id, sku_type) pairs of one day's SKU snapshots.

    The default day is the latest day of the item snapshot.
    """
    items = read_table(spark, tables, ITEM_SKUS)
    return plan.sku_dimension(read_table(spark, tables, BUNDLE_SKUS), items,
                              day if day is not None else latest_value(items, "dayid"))


def sku_type_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """SKUs carrying more than one type on a day."""
    return plan.sku_type_conflicts(read_table(spark, tables, BUNDLE_SKUS),
                                   read_table(spark, tables, ITEM_SKUS))


def unknown_item_skus(spark: SparkSession, tables: str) -> DataFrame:
    """Order items whose SKU is missing from that day's dimension."""
    return plan.unknown_item_skus(_raw(spark, tables), read_table(spark, tables, BUNDLE_SKUS),
                                  read_table(spark, tables, ITEM_SKUS))


def day_partition_scan(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """All raw rows of one load day."""
    raw = _raw(spark, tables)
    return plan.documents_of_day(raw, _day(raw, day))


def order_status_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Status codes, their labels and how often each occurs."""
    return plan.status_code_counts(_raw(spark, tables))


def order_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct orders per load day and order label."""
    return plan.label_counts(_raw(spark, tables))


def item_property_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Key/value rows of item properties of the latest documents."""
    return plan.item_property_pairs(_raw(spark, tables))


def date_parse_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Date field values that cannot be read as a time."""
    return plan.date_parse_failures(_raw(spark, tables))


def order_document_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Sale-order rows set aside as unloadable, with a reason."""
    return plan.quarantined_documents(_raw(spark, tables))


def warehouse_daily_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Daily volume per warehouse."""
    return plan.warehouse_daily_orders(_raw(spark, tables))


def order_paid_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose header paid amount differs from their payment entries."""
    return plan.paid_mismatches(_raw(spark, tables))


def order_status_history(spark: SparkSession, tables: str) -> DataFrame:
    """Which status every order had, from when until when."""
    return sales.status_history(_raw(spark, tables))


def sku_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Sales and refunds per day and SKU, from the current state of all orders."""
    return sales.sku_daily_sales(_raw(spark, tables))


def bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of SKUs by the number of orders that hold both."""
    return sales.bought_together(_raw(spark, tables))


def warehouse_dispatch_times(spark: SparkSession, tables: str) -> DataFrame:
    """How long each warehouse takes from payment to dispatch, per day of payment."""
    return sales.dispatch_times(_raw(spark, tables))


def max_text_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Longest value and NULL count of each text column of the raw table."""
    return plan.max_text_lengths(_raw(spark, tables))
