"""Order ETL: raw warehouse order documents → order lines and order reports.

Input is the raw document table (``data_id, wms_name, content, create_time,
edit_time, data_type, dayid``), where ``content`` is the order JSON.  Each
function here is a DataFrame → DataFrame step; together they form one
Catalyst plan per report with no Python workers.

Scale notes: every document is parsed once with ``from_json`` (the parser
materialises only the fields a plan uses); per-order sums and counts are
grouped aggregates with map-side partial aggregation, so hot warehouses or
hot order keys are reduced before the shuffle; the SKU dimension join lets
Spark broadcast the dimension when its measured size is small and otherwise
shuffle-joins with adaptive skew splitting for hot SKUs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions.dates import DATE_TIME_PATTERN, normalize_date_text, reformat_datetime
from settlekit.functions.json_doc import (
    DATE_FIELDS, HEADER_FIELDS, ITEM_FIELDS, ITEM_TYPE, PAY_TYPE, document_schema, has_key,
    is_json_object, parse_document, parse_text_fields)
from settlekit.functions.money import to_decimal
from settlekit.functions.text import (
    ORDER_STATUS_LABELS, REFUND_STATUS_LABELS, SHOP_STATUS_LABELS, decode_status,
    flag_bool_or_int, flag_true_only, flag_true_or_yes, kv_pairs, split_trimmed)
from settlekit.operators.aggregates import count_with_distinct
from settlekit.operators.dedup import keep_latest
from settlekit.operators.lookups import lookup
from settlekit.operators.projection import computed_once
from settlekit.sources.tables import scan_partition

SALE_ORDER = "saleOrder"
RAW_COLUMNS = ["data_id", "wms_name", "content", "create_time", "edit_time", "data_type", "dayid"]
AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"

# Item fields that clash with header names get this prefix in order lines.
CLASHING_ITEM_FIELDS = {"buyer_paid_amount", "seller_income_amount", "referrer_id"}


def sale_orders(raw: DataFrame) -> DataFrame:
    """Rows whose ``data_type`` is exactly ``saleOrder`` (case counts)."""
    return raw.where(F.col("data_type") == F.lit(SALE_ORDER))


def documents_of_day(raw: DataFrame, day: str) -> DataFrame:
    """One load day of raw documents (a partition filter on ``dayid``)."""
    return scan_partition(raw, day)


def payment_amounts(pays: Column) -> Column:
    """The ``amount`` of each payment entry as ``decimal(18,4)`` (NULL if not numeric)."""
    return F.transform(pays, lambda p: to_decimal(p["amount"], 18, 4))


def document_paid_sum(pays: Column) -> Column:
    """Exact sum of a document's numeric payment amounts; NULL when it has none."""
    amounts = F.filter(payment_amounts(pays), lambda a: a.isNotNull())
    total = F.aggregate(amounts, F.lit(0).cast(TOTAL_TYPE),
                        lambda acc, a: (acc + a).cast(TOTAL_TYPE))
    return F.when(F.size(amounts) > 0, total)


# ---------------------------------------------------------------- snapshots

def latest_documents(raw: DataFrame) -> DataFrame:
    """Latest version of each sale-order document per (data_id, wms_name).

    The kept row has the greatest ``edit_time`` (as text), then the greatest
    ``dayid``, then the greatest ``content``; NULL ``wms_name`` is a key of
    its own.  ``n_versions`` counts the key's input rows, repeats included.
    """
    docs = sale_orders(raw).select("data_id", "wms_name", "edit_time", "dayid", "content",
                                   "create_time")
    latest = keep_latest(docs, ["data_id", "wms_name"], ["edit_time", "dayid", "content"],
                         count_as="n_versions")
    return latest.select("data_id", "wms_name", "content", "create_time", "edit_time",
                         "dayid", "n_versions")


# ------------------------------------------------------------------- items

def _item_columns(item: Column) -> list[Column]:
    return [item[f].alias(f) for f in ITEM_FIELDS]


def _items_to_explode(items: Column) -> Column:
    """``items`` prepared for a plain explode: NULL → no row, [] → one NULL item.

    Folding the "has items" test into the generator's input, instead of
    filtering first, keeps Catalyst from pushing a filter on the parsed
    field below the projection, which would parse every document twice.
    """
    none = F.array().cast(T.ArrayType(ITEM_TYPE))
    one_empty = F.array(F.lit(None).cast(ITEM_TYPE))
    return (F.when(items.isNull(), none)
            .when(F.size(items) == 0, one_empty)
            .otherwise(items))


def explode_items(docs: DataFrame, keep: Sequence[str] = ("data_id", "wms_name", "dayid")) -> DataFrame:
    """One row per element of ``items``, with ``item_index`` from 0.

    ``items: []`` gives one row whose index and item fields are NULL; absent
    or NULL ``items`` and content that is not JSON give no row.
    """
    parsed = docs.select(*keep, parse_document(
        "content", document_schema([], items=True, pays=False))["items"].alias("items"))
    exploded = parsed.select(*keep, F.size("items").alias("n_items"),
                             F.posexplode(_items_to_explode(F.col("items"))).alias("pos", "item"))
    index = F.when(F.col("n_items") > 0, F.col("pos")).cast("int")
    return exploded.select(*keep, index.alias("item_index"), *_item_columns(F.col("item")))


def order_items(raw: DataFrame) -> DataFrame:
    """Items of every sale-order document, repeats kept."""
    return explode_items(sale_orders(raw))


# ---------------------------------------------------------------- payments

def order_payments(raw: DataFrame) -> DataFrame:
    """One row per payment entry of every sale-order document.

    ``amount_text`` is the entry's amount as text; ``amount`` is it as
    ``decimal(18,4)`` when it is a number or numeric text.
    """
    parsed = sale_orders(raw).select(
        "data_id", "wms_name", "dayid",
        parse_document("content", document_schema([], items=False, pays=True))["pays"]
        .alias("pays"))
    # The outer form plus a filter on the generated index: a plain posexplode
    # makes Spark infer "size(pays) > 0" and push it to the scan, where it
    # would parse every document a second time.
    exploded = (parsed.select("data_id", "wms_name", "dayid",
                              F.posexplode_outer("pays").alias("pay_index", "pay"))
                .where(F.col("pay_index").isNotNull()))
    return exploded.select(
        "data_id", "wms_name", "dayid", F.col("pay_index").cast("int").alias("pay_index"),
        F.col("pay.amount").alias("amount_text"),
        to_decimal(F.col("pay.amount"), 18, 4).alias("amount"))


def paid_totals(docs: DataFrame) -> DataFrame:
    """Exact paid total and document count per (data_id, wms_name).

    Each document's payments are summed inside its row first, so the
    grouped sum sees one value per document and combines map-side.
    """
    per_doc = docs.select(
        "data_id", "wms_name",
        document_paid_sum(parse_document(
            "content", document_schema([], items=False, pays=True))["pays"]).alias("doc_paid"))
    return (per_doc.groupBy("data_id", "wms_name")
            .agg(F.sum("doc_paid").cast(TOTAL_TYPE).alias("paid_amt"),
                 F.count(F.lit(1)).alias("n_docs")))


def order_paid_totals(raw: DataFrame, day: str) -> DataFrame:
    """Paid total per order and warehouse over one load day's sale orders."""
    return paid_totals(sale_orders(documents_of_day(raw, day)))


# ----------------------------------------------------------- SKU dimension

def sku_pairs(bundle_skus: DataFrame, item_skus: DataFrame) -> DataFrame:
    """(dayid, sku_id, sku_type) rows of both snapshots; bundles are ``combine``."""
    bundles = bundle_skus.select("dayid", "sku_id", F.lit("combine").alias("sku_type"))
    return bundles.unionByName(item_skus.select("dayid", "sku_id", "sku_type"))


def sku_dimension(bundle_skus: DataFrame, item_skus: DataFrame, day: str) -> DataFrame:
    """Distinct (sku_id, sku_type) pairs of one day; NULL and case are kept."""
    return (sku_pairs(scan_partition(bundle_skus, day), scan_partition(item_skus, day))
            .select("sku_id", "sku_type").distinct())


def sku_type_conflicts(bundle_skus: DataFrame, item_skus: DataFrame) -> DataFrame:
    """SKUs with two or more types on a day (NULL counts as a type)."""
    pairs = sku_pairs(bundle_skus, item_skus).distinct()
    return (pairs.groupBy("dayid", "sku_id")
            .agg(F.sort_array(F.collect_list("sku_type")).alias("types"),
                 F.count(F.lit(1)).cast("int").alias("n_types"))
            .where(F.col("n_types") >= 2))


def unknown_item_skus(raw: DataFrame, bundle_skus: DataFrame, item_skus: DataFrame) -> DataFrame:
    """Items whose SKU has no pair in that day's dimension, per day and SKU."""
    items = order_items(raw).where(F.col("sku_id").isNotNull()).select("dayid", "sku_id", "data_id")
    known = sku_pairs(bundle_skus, item_skus).select("dayid", "sku_id").distinct()
    missing = items.join(known, on=["dayid", "sku_id"], how="left_anti")
    return count_with_distinct(missing, ["dayid", "sku_id"], "data_id",
                               rows_as="n_items", distinct_as="n_orders")


# ------------------------------------------------------------- order lines

def order_lines(raw: DataFrame, bundle_skus: DataFrame, item_skus: DataFrame,
                day: str) -> DataFrame:
    """The daily order-line table: one row per item of each sale order.

    Header fields are copied with dates rewritten (``yyyyMMddHHmmss`` for
    send, pay, order, created and modified; ``yyyy-MM-dd HH:mm:ss`` for
    planned delivery and end time; unreadable text becomes NULL), statuses
    decoded and flags normalised.  Item fields follow, the three whose names
    clash with the header prefixed ``sub_``; the item's own SKU type wins
    over the dimension's.  ``paid_amt`` is the order's paid total over all of
    the day's documents with that key, repeated on every line.  A SKU with
    two types on the day duplicates its lines, as the dimension holds pairs.
    """
    docs = sale_orders(documents_of_day(raw, day)).select("data_id", "wms_name", "create_time", "edit_time", "content")
    # The totals join whole documents: their wide headers are copied to the items only afterwards.
    order = ["data_id", "wms_name"]
    paid = lookup(docs, paid_totals(docs), order, order, "order_", ["paid_amt"])
    parsed = paid.select(
        "data_id", "wms_name", "create_time", "edit_time", F.col("order_paid_amt").alias("paid_amt"),
        parse_document("content", document_schema(HEADER_FIELDS, items=True, pays=False))
        .alias("doc"))
    lines = parsed.select("data_id", "wms_name", "create_time", "edit_time", "paid_amt",
                          *[F.col(f"doc.{f}").alias(f) for f in HEADER_FIELDS],
                          F.explode(_items_to_explode(F.col("doc.items"))).alias("item"))
    joined = lookup(lines.withColumn("item_sku_id", F.col("item.sku_id")), sku_dimension(bundle_skus, item_skus, day),
                    ["item_sku_id"], ["sku_id"], "dim_", ["sku_type"])

    def header(f: str) -> Column:
        c = F.col(f)
        if f == "is_cod":
            return flag_true_only(c).alias(f)
        if f in ("send_date", "pay_date", "order_date", "created", "modified"):
            return reformat_datetime(c, "yyyyMMddHHmmss").alias(f)
        if f in ("plan_delivery_date", "end_time"):
            return reformat_datetime(c, "yyyy-MM-dd HH:mm:ss").alias(f)
        if f == "status":
            return decode_status(c, ORDER_STATUS_LABELS).alias(f)
        if f == "shop_status":
            return decode_status(c, SHOP_STATUS_LABELS).alias(f)
        return c.alias(f)

    def item(f: str) -> Column:
        c = F.col(f"item.{f}")
        name = f"sub_{f}" if f in CLASHING_ITEM_FIELDS else f
        if f == "is_gift":
            return flag_true_or_yes(c).alias(name)
        if f == "is_presale":
            return flag_bool_or_int(c).alias(name)
        if f == "refund_status":
            return decode_status(c, REFUND_STATUS_LABELS).alias(name)
        if f == "sku_type":
            return F.coalesce(c, F.col("dim_sku_type")).alias(name)
        return c.alias(name)

    return joined.select(
        "data_id", "wms_name", *[header(f) for f in HEADER_FIELDS],
        *[item(f) for f in ITEM_FIELDS], "paid_amt",
        F.col("create_time").alias("api_created_time"),
        F.col("edit_time").alias("api_edit_time"),
        F.lit(day).alias("dayid"))


# ---------------------------------------------------------------- reports

def status_code_counts(raw: DataFrame) -> DataFrame:
    """Occurrences of each raw status code with its label.

    ``status`` and ``shop_status`` come from each sale-order document that is
    a JSON object, ``refund_status`` from each element of its items; NULL
    codes count too.  The label ignores the code's case.  The document is
    parsed once with text fields only (``items`` as its JSON text), which
    also tells objects from other content; then only the items text is
    parsed for the refund codes.
    """
    doc, is_object = parse_text_fields("content", ["status", "shop_status", "items"])
    parsed = sale_orders(raw).select(doc.alias("d"), is_object.alias("obj"))
    items = F.from_json(F.col("d.items"), T.ArrayType(ITEM_TYPE))

    def code(field: str, value: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), value.alias("code"))

    codes = F.concat(
        F.array(code("status", F.col("d.status")), code("shop_status", F.col("d.shop_status"))),
        F.coalesce(F.transform(items, lambda i: code("refund_status", i["refund_status"])),
                   F.array().cast("array<struct<field:string,code:string>>")))
    counted = (parsed.select(F.explode(F.when(F.col("obj"), codes)).alias("c"))
               .groupBy("c.field", "c.code").agg(F.count(F.lit(1)).alias("n")))
    label = (F.when(F.col("field") == "status", decode_status("code", ORDER_STATUS_LABELS))
             .when(F.col("field") == "shop_status", decode_status("code", SHOP_STATUS_LABELS))
             .otherwise(decode_status("code", REFUND_STATUS_LABELS)))
    return counted.select("field", "code", label.alias("label"), "n")


def label_counts(raw: DataFrame) -> DataFrame:
    """Distinct orders per (load day, label) from the comma-separated labels."""
    doc, is_object = parse_text_fields("content", ["labels"])
    parsed = sale_orders(raw).select("dayid", "data_id", doc.alias("d"), is_object.alias("obj"))
    labels = parsed.select(
        "dayid", "data_id",
        F.explode(F.when(F.col("obj"), split_trimmed(F.col("d.labels")))).alias("label"))
    return count_with_distinct(labels, ["dayid", "label"], "data_id", distinct_as="n_orders")


def item_property_pairs(raw: DataFrame) -> DataFrame:
    """Key/value rows from each item's ``properties_value`` (``k:v;k:v``).

    Items come from the latest version of each document.  A key repeated in
    one item keeps its last value.
    """
    items = explode_items(latest_documents(raw), keep=("data_id", "wms_name"))
    pairs = items.select("data_id", "wms_name", "item_index",
                         F.explode(kv_pairs("properties_value", ";", ":")).alias("p"))
    return pairs.select("data_id", "wms_name", "item_index",
                        F.col("p.key").alias("prop_key"), F.col("p.value").alias("prop_value"))


def date_parse_failures(raw: DataFrame) -> DataFrame:
    """Non-NULL date field values that do not name a real calendar time."""
    doc, is_object = parse_text_fields("content", DATE_FIELDS)
    parsed = sale_orders(raw).select("data_id", "wms_name", "dayid", doc.alias("d"),
                                     is_object.alias("obj"))
    # Non-objects explode to nothing; a filter on the parsed struct would be
    # pushed below the projection and parse each document again.
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"d.{f}").alias("raw_value"))
                       for f in DATE_FIELDS])
    values = parsed.select("data_id", "wms_name", "dayid",
                           F.explode(F.when(F.col("obj"), fields)).alias("v"))
    text = normalize_date_text(F.col("v.raw_value"))
    valid = text.rlike(DATE_TIME_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()
    return (values.where(F.col("v.raw_value").isNotNull() & ~F.coalesce(valid, F.lit(False)))
            .select("data_id", "wms_name", "dayid", "v.field", "v.raw_value")
            .distinct())


def quarantine_reason(content: str = "content", wms_name: str = "wms_name") -> Column:
    """Why a sale-order row cannot be loaded, or NULL when it can."""
    return (F.when(~is_json_object(content), F.lit("bad_json"))
            .when(~has_key(content, "items"), F.lit("missing_items"))
            .when(F.col(wms_name).isNull(), F.lit("missing_wms")))


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Sale-order rows with a ``reason`` column (NULL for loadable rows)."""
    return sale_orders(raw).select(*RAW_COLUMNS, quarantine_reason().alias("reason"))


def quarantined_documents(raw: DataFrame) -> DataFrame:
    """Sale-order rows that fail validation, with the first failing reason."""
    return with_quarantine_reason(raw).where(F.col("reason").isNotNull())


def warehouse_daily_orders(raw: DataFrame) -> DataFrame:
    """Per load day and warehouse: rows, distinct orders, items, paid total.

    Items are counted only for content that is a JSON object; ``from_json``
    yields NULL fields for anything else (arrays included), so one parse
    serves both the item count and the payments.
    """
    parsed = sale_orders(raw).select(
        "dayid", "wms_name", "data_id",
        parse_document("content", document_schema([], items=True, pays=True)).alias("d"))
    per_row = parsed.select(
        "dayid", "wms_name", "data_id",
        F.coalesce(F.size("d.items"), F.lit(0)).alias("items"),
        document_paid_sum(F.col("d.pays")).alias("paid"))
    counted = count_with_distinct(per_row, ["dayid", "wms_name"], "data_id", rows_as="n_rows",
                                  distinct_as="n_orders", sums={"n_items": "items", "paid_total": "paid"})
    return counted.select("dayid", "wms_name", "n_rows", "n_orders",
                          F.col("n_items").cast("bigint").alias("n_items"),
                          F.col("paid_total").cast(TOTAL_TYPE).alias("paid_total"))


def paid_mismatches(raw: DataFrame) -> DataFrame:
    """Latest documents whose header ``paid_amount`` differs from their payments.

    One text-only parse gives ``paid_amount``, the ``pays`` JSON text and the
    is-object test; only the pays text is parsed again.  The compared values
    sit above a one-element ``inline`` so the final filter does not make
    Spark parse the documents a second time.
    """
    doc, is_object = parse_text_fields("content", ["paid_amount", "pays"], within=["amount"])
    latest = latest_documents(raw).select("data_id", "wms_name", doc.alias("d"),
                                          is_object.alias("obj"))
    pays = F.from_json(F.col("d.pays"), T.ArrayType(PAY_TYPE))
    sides = computed_once(latest, ["data_id", "wms_name"], [
        F.col("obj").alias("obj"),
        to_decimal(F.col("d.paid_amount"), 18, 4).alias("paid_amount"),
        document_paid_sum(pays).alias("paid_sum")])
    differs = F.col("obj") & ~F.col("paid_amount").eqNullSafe(F.col("paid_sum"))
    return sides.where(differs).select(
        "data_id", "wms_name", "paid_amount", "paid_sum",
        (F.col("paid_sum") - F.col("paid_amount")).cast("decimal(29,4)").alias("diff"))


def max_text_lengths(df: DataFrame) -> DataFrame:
    """Longest value (in characters) and NULL count of every string column.

    One pass computes all columns' aggregates in a single row, which is then
    turned into one row per column.
    """
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for c in text_cols:
        aggs.append(F.max(F.length(c)).cast("int").alias(f"len_{c}"))
        aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint")
                    .alias(f"null_{c}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"len_{c}").alias("max_length"),
                              F.coalesce(F.col(f"null_{c}"), F.lit(0).cast("bigint"))
                              .alias("n_null"))
                     for c in text_cols])
    return wide.select(F.inline(rows))
