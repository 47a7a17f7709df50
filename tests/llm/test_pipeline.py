"""The stages one after the other."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_the_columns_and_pack_every_document(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        docs = left
    packed = corpus_pipeline.run(spark, odd)
    assert packed.where("piece = 0").count() == docs.count()
