"""The operators applied to a folder of tables.

Each function takes (spark, tables folder), works on the whole table and returns
one row per document, page, piece or match, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm import (bpe, decontaminate, filter_audit, lines, neardup, neighbours, packing, pii, quality, repeats, toxicity, warc)
from settlekit.session import fresh_path
from settlekit.sources.tables import read_table

#: Labelled documents that the quality and toxicity models learn from, at most.
TRAINED_ON = 4000


def _remainder(id_column: str, parts: int) -> Column:
    """Which of ``parts`` folds an id belongs to."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text")


def _labels(spark: SparkSession, tables: str, column: str, parts: int, held_out: int) -> DataFrame:
    """The labels of all folds but the held-out one."""
    return (read_table(spark, tables, "labels", ["doc_id", column]).where(F.col(column).isNotNull())
            .where(_remainder("doc_id", parts) != held_out).select(F.col("doc_id").alias("id"), F.col(column).alias("label")))


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _judged(scores: DataFrame, parts: int, held_out: int, threshold: float) -> DataFrame:
    return scores.select(F.col("id").alias("doc_id"), (_remainder("id", parts) == held_out).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for quality; a quarter of the ids is held out from training."""
    docs = _texts(read_table(spark, tables, "documents"))
    labels = _labels(spark, tables, "quality", 4, 2)
    model = quality.train(quality.sample(labels, docs, TRAINED_ON), positive=labels.agg(F.avg("label")).first()[0])
    return _judged(quality.score(docs, model), 4, 2, 0.7)


def toxicity_model(spark: SparkSession, tables: str, docs: DataFrame) -> toxicity.Model:
    """Train on the labelled documents among ``docs``, less the held-out fifth of the ids."""
    return toxicity.train(quality.sample(_labels(spark, tables, "toxic", 5, 0), _texts(docs), TRAINED_ON))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity, with its toxic spans."""
    docs = read_table(spark, tables, "documents")
    tagged = toxicity.tag(_texts(docs), toxicity_model(spark, tables, docs))
    return _judged(tagged, 5, 0, 0.5)


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to, by pairs of words."""
    found = neardup.near_copies(read_table(spark, tables, "documents"), k=2, percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    left = repeats.drop_repeats(read_table(spark, tables, "documents"), width=50)
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", _digest(F.col("text")).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """A place for every document in training sequences of 4096 tokens."""
    placed = packing.pack(read_table(spark, tables, "documents"), capacity=4096, end_id=1)
    return placed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, tables, "embeddings")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    found = decontaminate.benchmark_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind and the spans as text."""
    found = pii.find_personal_data(read_table(spark, tables, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in pii.KINDS]
    counts = [(F.size(kinds) - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(pii.KINDS, counts, strict=True)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(certain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives below the work folder and read their records back."""
    target = fresh_path(spark, "archives")
    warc.write_archives(read_table(spark, tables, "pages"), target)
    return warc.read_archives(spark, target)


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without lines that at least three documents share."""
    left = lines.drop_shared_lines(read_table(spark, tables, "documents"), min_documents=3, min_chars=20)
    return left.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every whole document, and the text that they decode to."""
    encoded = bpe.encode(read_table(spark, tables, "documents"), keep=["doc_id"]).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    decoded = bpe.decode(encoded, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", _digest(F.col("decoded")).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five document filters remove in every order that they can be applied in."""
    return filter_audit.audit(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
