"""Writing pages to WARC archives and reading archives back in parallel.

An archive is one long file, and the text that opens a record may also stand
inside a page.  Spark therefore cuts the files at every opening text, in as many
tasks as it likes.  Each piece is a candidate record, whose header says where
its successor starts.  Following these links from the start of the file, in
jumps that double, reaches the real records; openings inside a page are never
reached, and the pieces behind them return to the record that they belong to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.stages import lookup, stored
from settlekit.session import ship_package

_OPENING = "WARC/1.0\r\n"
_END = "\r\n\r\n"


def write_archives(pages: DataFrame, target: str, min_bytes: int = 100, records_per_file: int = 50_000,
                   id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write one record per page to archive files in the new folder ``target``.

    Of pages with equal payloads of at least ``min_bytes`` the one with the
    smallest id is a ``response``; the others are ``revisit`` records that refer
    to it and hold no payload.  A null page counts as an empty one.  White space
    and control characters in an address become ``%20``.
    """
    payload = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    rows = rows.withColumn("key", F.xxhash64("id", "digest"))
    large = rows.where(F.col("size") >= min_bytes).select("key", "id", "digest")
    firsts = (large.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
              .select("digest", "first"))
    revisits = stored(large.join(firsts, "digest").where("id > first").select("key", "first").distinct(), "warc")
    again = F.col("first").isNotNull()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(_END))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit(_OPENING + "WARC-Type: "), F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        F.when(again, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
                                     "\r\nWARC-Refers-To: "), name(F.col("first")))).otherwise(F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit(_END), block, F.lit(_END[:-1]))  # the writer ends each row with the last line feed
    (lookup(rows, revisits, "key").select(record.alias("value")).write
     .option("lineSep", "\n").option("maxRecordsPerFile", records_per_file).text(target))


def _parsed(pieces: DataFrame) -> DataFrame:
    """Header fields of candidate records, and the payload's size and digest where all of it is there."""
    head = F.when(F.col("value").contains(_END), F.substring_index("value", _END, 1))
    field = lambda of, pattern: F.nullif(F.regexp_extract(of, r"(?im)^" + pattern + r"[ \t]*\r?$", 1), F.lit(""))
    out = pieces.withColumn("head", head)
    out = out.withColumn("length", field("head", r"Content-Length:[ \t]*([0-9]+)").try_cast("long"))
    body = F.octet_length("head") + 4
    out = (out.withColumn("size", F.octet_length("value").cast("long"))
           .withColumn("declared", body + F.col("length") + 4)
           .withColumn("http", F.substring_index(F.expr("substring(value, length(head) + 5)"), _END, 1)))
    start = body + F.octet_length("http") + 4
    payload = F.col("value").cast("binary").substr(start + 1, (F.col("declared") - 4 - start).cast("int"))
    revisit = F.lower(field("head", r"WARC-Type:[ \t]*(\S+)")) == "revisit"
    whole = F.col("declared") <= F.col("size")
    page = lambda name: field("head", name + r":[ \t]*<urn:page:(-?[0-9]+)>").try_cast("long")
    return out.select(
        *(c for c in pieces.columns if c != "value"), "size", "declared", page("WARC-Record-ID").alias("page_id"),
        F.when(whole & revisit, field("http", r"Content-Length:[ \t]*([0-9]+)").try_cast("long"))
        .when(whole, F.octet_length(payload).cast("long")).alias("payload_bytes"),
        F.when(whole & revisit, field("head", r"WARC-Payload-Digest:[ \t]*sha256:([0-9a-f]+)"))
        .when(whole, F.sha2(payload, 256)).alias("payload_digest"),
        F.lower(field("head", r"WARC-Type:[ \t]*(\S+)")).alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def _follow(group: pa.Table) -> pa.Table:
    """Mark a file's real records, and name for each piece the record that it belongs to."""
    group = group.sort_by([("block", "ascending"), ("piece", "ascending")])
    size = group["size"].to_numpy()
    start = np.cumsum(size + len(_OPENING)) - size - len(_OPENING) - len(_OPENING)  # where its opening text stands
    declared = group["declared"].fill_null(-1).to_numpy()
    n = len(size)
    after = np.where(declared >= 0, start + len(_OPENING) + declared, -1)
    jump = np.searchsorted(start, after)
    jump[(jump < n) & (start[np.minimum(jump, n - 1)] != after)] = n
    jump = np.append(jump, n)
    real = np.zeros(n + 1, bool)
    real[1 if n > 1 and start[1] == 0 else n] = True  # piece 0 is what stands before the first opening text
    for _ in range(n.bit_length()):
        real[jump[real]] = True
        jump = jump[jump]
    real = real[:-1] & (start + len(_OPENING) + declared <= start[-1] + len(_OPENING) + size[-1])
    record = np.maximum.accumulate(np.where(real, np.arange(n), -1))
    inside = (record >= 0) & (start < np.where(record >= 0, after[record], 0))
    split = np.isin(record, record[inside & ~real])
    return group.append_column("real", pa.array(real)).append_column(
        "record", pa.array(np.where(inside & split, record, -1)))


def read_archives(spark: SparkSession, source: str) -> DataFrame:
    """Read the records of all archive files in a folder.

    Returns one row per record: ``page_id``, ``payload_bytes``,
    ``payload_digest`` (SHA-256 in lower-case hex, both of the full payload),
    ``record_type`` and ``refers_to``.  A record that the end of its file cuts
    off is left out, and so is what follows damage that breaks the chain.  Only
    the header fields of one file's records meet in a task, never their content.
    """
    ship_package(spark)
    pieces = (spark.read.option("lineSep", _OPENING).text(source)
              .withColumns({"key": F.xxhash64("value"), "check": F.xxhash64(F.lit(1), "value")}))
    parsed = _parsed(pieces.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                   F.monotonically_increasing_id().alias("piece")))
    schema = parsed.select("*").schema.add("real", "boolean").add("record", "long")
    records = stored(parsed.groupBy("file").applyInArrow(_follow, schema), "warc")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    whole = records.where("real and record < 0").select(columns)
    # Files may be cut into other tasks when they are read again, so pieces are known by their content alone
    broken = records.where("record >= 0").select("file", "record", "block", "piece", "key", "check")
    if broken.isEmpty():
        return whole
    texts = lookup(pieces, broken.select("key").distinct(), "key", "inner").groupBy("key", "check").agg(F.first("value").alias("value"))
    joined = (broken.join(texts, ["key", "check"]).groupBy("file", "record")
              .agg(F.sort_array(F.collect_list(F.struct("block", "piece", "value"))).alias("parts"))
              .select("file", F.array_join("parts.value", _OPENING).alias("value")))
    return whole.unionByName(_parsed(joined).select(columns))
