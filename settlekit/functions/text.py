"""Text helpers: status dictionaries, flags, delimited text and URLs."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes and their labels.
ORDER_STATUS_LABELS = {
    "waitpay": "待付款",
    "delivering": "发货中",
    "merged": "被合并",
    "question": "异常",
    "split": "被拆分",
    "waitoutersent": "等供销商|外仓发货",
    "waitconfirm": "已付款待审核",
    "waitfconfirm": "已客审待财审",
    "sent": "已发货",
    "cancelled": "取消",
}

# Shop (marketplace) status codes and their labels.
SHOP_STATUS_LABELS = {
    "wait_buyer_pay": "等待买家付款",
    "wait_seller_send_goods": "等待卖家发货",
    "wait_buyer_confirm_goods": "等待买家确认收货",
    "trade_finished": "交易成功",
    "trade_closed": "付款后交易关闭",
    "trade_closed_by_taobao": "付款前交易关闭",
}

# Item refund status codes and their labels.
REFUND_STATUS_LABELS = {
    "none": "未申请",
    "waiting": "退款中",
    "success": "退款成功",
    "closed": "退款关闭",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict[str, str]) -> Column:
    """A map literal built from a Python dict."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def decode_status(code: Column | str, mapping: dict[str, str]) -> Column:
    """Label for a code, ignoring case; unknown codes pass through as given."""
    code = _col(code)
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(literal_map(mapping), F.lower(code)), code))


def flag_true_only(value: Column | str) -> Column:
    """1 when the text is ``true`` in any case, else 0 (NULL included)."""
    return F.when(F.lower(_col(value)) == "true", F.lit(1)).otherwise(F.lit(0))


def flag_true_or_yes(value: Column | str) -> Column:
    """1 for ``true`` (any case) or ``是``, else 0 (NULL included)."""
    v = F.lower(_col(value))
    return F.when(v.isin("true", "是"), F.lit(1)).otherwise(F.lit(0))


def flag_bool_or_int(value: Column | str) -> Column:
    """``true`` → 1, ``false`` → 0 (any case), else the text as an integer or NULL."""
    v = _col(value)
    low = F.lower(v)
    return (F.when(low == "true", F.lit(1))
            .when(low == "false", F.lit(0))
            .otherwise(v.try_cast("int")))


def strip_and_split(value: Column | str, strip_pattern: str, separator: str) -> Column:
    """Remove characters matching a regex, then split on a regex separator."""
    return F.split(F.regexp_replace(_col(value), strip_pattern, ""), separator)


def strip(value: Column) -> Column:
    """Remove white space of every kind at both ends."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def split_trimmed(value: Column | str, separator: str = ",") -> Column:
    """Split delimited text and trim each part; empty parts are removed."""
    parts = F.transform(F.split(_col(value), separator), lambda p: strip(p))
    return F.filter(parts, lambda p: p != "")


def has_int_element(value: Column | str, number: int, separator: str = ",") -> Column:
    """True when an element of delimited text is, trimmed, this integer.

    NULL or empty text gives False; non-numeric elements never match.
    """
    parts = F.split(_col(value), separator)
    hit = F.exists(parts, lambda p: strip(p).try_cast("int") == F.lit(number))
    return F.coalesce(hit, F.lit(False))


def kv_pairs(value: Column | str, entry_sep: str = ";", kv_sep: str = ":") -> Column:
    """Split ``k1:v1;k2:v2`` text into an array of (key, value) structs.

    Each entry is cut at its first ``kv_sep``; key and value are trimmed.
    Entries without the separator or with an empty key are dropped, and when
    a key repeats the last entry wins.  NULL or empty text gives [].
    """
    entries = F.split(F.coalesce(_col(value), F.lit("")), entry_sep)
    pairs = F.transform(entries, lambda e: F.struct(
        strip(F.substring_index(e, kv_sep, 1)).alias("key"),
        strip(F.substring(e, F.locate(kv_sep, e) + F.lit(len(kv_sep)),
                           F.lit(1 << 30))).alias("value"),
        F.locate(kv_sep, e).alias("at")))
    kept = F.filter(pairs, lambda p: (p["at"] > 0) & (p["key"] != ""))
    kept = F.transform(kept, lambda p: F.struct(p["key"].alias("key"),
                                                p["value"].alias("value")))
    # map_from_entries keeps the last value of a repeated key under the
    # LAST_WIN policy; doing it by hand keeps the session setting untouched.
    indexed = F.transform(kept, lambda p, i: F.struct(p["key"].alias("key"),
                                                      p["value"].alias("value"),
                                                      i.alias("i")))
    last = F.filter(indexed, lambda p: ~F.exists(
        indexed, lambda q: (q["key"] == p["key"]) & (q["i"] > p["i"])))
    return F.transform(last, lambda p: F.struct(p["key"].alias("key"),
                                                p["value"].alias("value")))


def kv_map(value: Column | str, entry_sep: str = ",", kv_sep: str = ":") -> Column:
    """Delimited ``k:v`` text as a map; a repeated key keeps its last value."""
    return F.map_from_entries(kv_pairs(value, entry_sep, kv_sep))


def url_file_stem(url: Column | str, stop: str, strip_query: bool) -> Column:
    """The last path segment of a URL up to the first ``stop`` character.

    Outer white space and trailing slashes are removed first.  With
    ``strip_query`` everything from the first ``?`` is dropped before the
    segment is taken (workbook feed: ``m1_20240105.zip?t=1`` → ``m1``);
    without it the query stays (CSV feed, stop ``.``: → ``m1_20240105``).
    """
    u = strip(_col(url))
    if strip_query:
        u = F.substring_index(u, "?", 1)
    u = F.regexp_replace(u, "/+$", "")
    segment = F.substring_index(u, "/", -1)
    return F.substring_index(segment, stop, 1)
