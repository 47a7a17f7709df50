"""Payment-gateway reply messages: flat ``<xml>`` documents of text elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements a gateway reply may carry (any order, some wrapped in CDATA).
REPLY_ELEMENTS = [
    "return_code", "return_msg", "appid", "mch_id", "device_info",
    "nonce_str", "sign", "result_code", "prepay_id", "trade_type", "code_url",
]

_CORRUPT = "_corrupt_record"
_REPLY = T.StructType([T.StructField(e, T.StringType()) for e in REPLY_ELEMENTS])
_SCHEMA = T.StructType([T.StructField("xml", T.ArrayType(_REPLY)), T.StructField(_CORRUPT, T.StringType())])
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "ignoreSurroundingSpaces": "false",
}
# What may stand before the root element: a byte-order mark, declarations, instructions and comments.
_PROLOG = r"(?s)^\x{FEFF}?\s*+(?:(?:<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*+)?>)\s*+)*+"
# Comments, instructions and CDATA may hold anything, also tags; the shape is judged without them.
_OPAQUE = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
# Of a document with one outermost <xml>, that element is all there is when it starts and ends the text.
_STARTS = r"^<xml[\s/>]"
_ENDS = r"^<xml(\s[^<>]*)?/>\s*$|</xml\s*>\s*$"


def parse_reply(body: Column | str) -> Column:
    """Parse a reply body into a struct of the fields the payment flow uses.

    Fields: code_url, prepay_id, mch_id, return_code, result_code, codes
    (``return_code + '_' + result_code``), return_msg and error.  A missing
    element reads as ``''``, so a failed call gives ``codes = 'FAIL_'``.  A
    blank, malformed or non-``<xml>`` body sets every field to NULL and
    ``error`` to a message; the job never fails on a bad body.
    """
    b = F.col(body) if isinstance(body, str) else body
    root = F.regexp_replace(b, _PROLOG, "")
    # inside an outer element, a second root, text beside it or a stray end tag shows
    outer = F.from_xml(F.concat(F.lit("<reply>"), root, F.lit("</reply>")), _SCHEMA, _XML_OPTIONS)
    parsed = F.get(outer["xml"], F.lit(0))
    shape = F.regexp_replace(root, _OPAQUE, "")
    error = (F.when(b.isNull() | (F.trim(b) == ""), F.lit("blank message"))
             .when(~shape.rlike(_STARTS), F.lit("root element is not <xml>"))
             .when(~shape.rlike(_ENDS) | outer[_CORRUPT].isNotNull() | ~F.coalesce(F.size(outer["xml"]) == 1, F.lit(False)),
                   F.lit("malformed XML")))

    def field(name: str) -> Column:
        return F.when(error.isNull(), F.coalesce(parsed[name], F.lit("")))

    return F.struct(
        field("code_url").alias("code_url"),
        field("prepay_id").alias("prepay_id"),
        field("mch_id").alias("mch_id"),
        field("return_code").alias("return_code"),
        field("result_code").alias("result_code"),
        F.when(error.isNull(), F.concat(field("return_code"), F.lit("_"),
                                        field("result_code"))).alias("codes"),
        field("return_msg").alias("return_msg"),
        error.alias("error"),
    )
