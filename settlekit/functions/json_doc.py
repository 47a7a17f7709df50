"""The sale-order JSON document: its fields and one-pass parsing.

An order document is a JSON object of text header fields with two arrays:
``items`` (one object per order line) and ``pays`` (one object per payment
entry).  Everything is read as text, and numbers keep the digits that they are
written with: ``1.50`` stays ``1.50``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header fields of an order document, in output order.
HEADER_FIELDS = [
    "is_cod", "l_id", "send_date", "pay_date", "freight", "receiver_city",
    "receiver_state", "receiver_town", "receiver_name", "receiver_mobile",
    "wms_co_id", "logistics_company", "free_amount", "shop_id", "shop_name",
    "question_type", "outer_pay_id", "so_id", "type", "order_from", "status",
    "pay_amount", "shop_buyer_id", "open_id", "shop_status", "order_date",
    "question_desc", "o_id", "co_id", "drp_co_id_from", "labels",
    "paid_amount", "currency", "buyer_message", "lc_id", "invoice_title",
    "invoice_type", "buyer_tax_no", "creator_name", "plan_delivery_date",
    "node", "drp_co_id_to", "f_freight", "shop_site", "un_lid", "end_time",
    "receiver_country", "receiver_zip", "seller_flag", "receiver_email",
    "referrer_id", "referrer_name", "skus", "f_weight", "weight", "buyer_id",
    "buyer_paid_amount", "seller_income_amount", "chosen_channel", "created",
    "modified",
]

# Fields of one element of ``items``, in output order.
ITEM_FIELDS = [
    "is_gift", "sku_id", "name", "refund_status", "refund_id", "price",
    "outer_oi_id", "item_status", "i_id", "properties_value", "oi_id",
    "amount", "shop_sku_id", "raw_so_id", "qty", "is_presale", "base_price",
    "pic", "sku_type", "shop_i_id", "buyer_paid_amount",
    "seller_income_amount", "referrer_id",
]

# Date fields of the header.
DATE_FIELDS = ["send_date", "pay_date", "order_date", "created", "modified",
               "plan_delivery_date", "end_time"]

ITEM_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in ITEM_FIELDS])
PAY_TYPE = T.StructType([T.StructField("amount", T.StringType())])


def document_schema(header_fields=None, items: bool = True, pays: bool = True) -> T.StructType:
    """Schema for ``from_json`` holding only the parts a plan needs.

    Asking for fewer fields keeps the parser from materialising the rest;
    Spark prunes unused fields further when it can.
    """
    fields = [T.StructField(f, T.StringType())
              for f in (HEADER_FIELDS if header_fields is None else header_fields)]
    if items:
        fields.append(T.StructField("items", T.ArrayType(ITEM_TYPE)))
    if pays:
        fields.append(T.StructField("pays", T.ArrayType(PAY_TYPE)))
    return T.StructType(fields)


# A string as a whole, and a number that ends there.  All repetitions are possessive, so long documents take linear
# time and no stack.
_STRING = r'''"[^"\\]*+(?:\\.[^"\\]*+)*+"'''
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![0-9A-Za-z.+-])"
_THEN_NUMBER = r"\s*+:\s*+[-0-9]"


def _text_names(kind: T.DataType) -> set[str]:
    """Names of all text fields of a schema."""
    if isinstance(kind, T.ArrayType):
        return _text_names(kind.elementType)
    fields = kind.fields if isinstance(kind, T.StructType) else []
    return {f.name for f in fields if isinstance(f.dataType, T.StringType)}.union(*(_text_names(f.dataType) for f in fields))


def quote_numbers(text: Column | str, names: Iterable[str]) -> Column:
    """JSON text in which the numbers of the named fields are strings of the same digits.

    Read as text, a bare number would pass through a double, which drops trailing
    zeros and digits beyond the sixteenth.  Fields count by name at any depth;
    everything else stays as it is, and malformed JSON stays malformed.
    """
    own = "|".join(re.escape(n) for n in sorted(names))
    named = f'"(?:{own})"'
    other = f'(?:[^"]++|(?!(?="[^"\\\\]*+"{_THEN_NUMBER}){named}){_STRING})*+'
    return F.regexp_replace(text, F.lit(rf"\G({other}{named}\s*+:\s*+)({_NUMBER})"), F.lit('$1"$2"'))


def single_object(text: Column | str, schema: T.StructType, within: Iterable[str] = ()) -> Column:
    """The fields of a text that is one JSON object and nothing else, or NULL.

    Read alone, an object may be followed by any text.  Inside an array it may
    not, so trailing text, a second value, stray braces, single quotes, arrays
    and scalars all give NULL.  ``within`` names fields inside values that are
    read as JSON text, whose numbers keep their digits as well.
    """
    t = F.col(text) if isinstance(text, str) else text
    rows = F.from_json(F.concat(F.lit("["), quote_numbers(t, _text_names(schema).union(within)), F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    return F.when((F.size(rows) == 1) & t.rlike(r"\}\s*$"), F.get(rows, F.lit(0)))


def parse_document(content: Column | str, schema: T.StructType | None = None) -> Column:
    """Parse order JSON text into a struct; text that is not one JSON object gives NULL."""
    return single_object(content, schema or document_schema())


def is_json_object(text: Column | str) -> Column:
    """True when the text is one well-formed JSON object (``{}`` included)."""
    return single_object(text, T.StructType([T.StructField("_", T.StringType())])).isNotNull()


def has_key(text: Column | str, key: str) -> Column:
    """True when the text is a JSON object with this top-level key."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), F.lit(key)),
                      F.lit(False))


def parse_text_fields(content: Column | str, names, within: Iterable[str] = ()) -> tuple[Column, Column]:
    """(struct of text fields, is-object flag) from a single parse."""
    parsed = single_object(content, T.StructType([T.StructField(n, T.StringType()) for n in names]), within)
    return parsed, parsed.isNotNull()
