"""Held-out accuracy of the learnt scores, and what they make of odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlekit.llm import boosting, jobs, quality, toxicity


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("job, label, parts, fold", [(jobs.quality_scores, "quality", 4, 2), (jobs.toxicity_scores, "toxic", 5, 0)])
def test_held_out_accuracy(spark, tables, job, label, parts, fold):
    scores = job(spark, tables).toPandas().set_index("doc_id")
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    assert (scores.held_out == [zlib.crc32(str(i).encode()) % parts == fold for i in scores.index]).all()
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet")).toPandas().set_index("doc_id")[label]
    both = scores.join(labels, how="inner")
    held = both[both.held_out]
    assert (held.predicted == held[label]).mean() > 0.96


def test_scores_of_odd_rows(spark, odd_docs, no_docs):
    texts = odd_docs.select(F.col("doc_id").alias("id"), "text")
    # made-up sentences with an insult, in changing company
    rows = [(int(i % 2), f"w{i} k{i} {'idiot' if i % 2 else 'day'} v{i} u{i}") for i in range(200)]
    learnt = spark.createDataFrame(rows, "label int, text string")
    scored = quality.score(texts, quality.train(learnt)).collect()
    assert len(scored) == 9 and all(0 <= r.score <= 1 for r in scored)
    model = toxicity.train(learnt)
    tagged = toxicity.tag(texts, model).collect()
    assert len(tagged) == 9 and all(r.score == 0 and r.spans == [] for r in tagged if r.id in (1, 2, 3))
    text = "Müller sagt: \"Idiot!\" Fine."
    found = toxicity.tag(spark.createDataFrame([(1, text)], "id long, text string"), model).first()
    assert [text[s.start:s.end] for s in found.spans] == ["Idiot"] and found.score > 0.5
    assert toxicity.drop_toxic(odd_docs, model).count() == 9
    assert toxicity.drop_toxic(no_docs, model).count() == quality.score(no_docs.selectExpr("doc_id id", "text"), quality.train(
        learnt.limit(0))).count() == 0


def test_copies_of_a_toxic_text_hide_no_insult(spark):
    # made-up sentences with an insult, and many equal or nearly equal ones
    rows = [(i % 2, f"w{i} k{i} {'idiot' if i % 2 else 'day'} v{i} u{i}") for i in range(200)]
    text = spark.createDataFrame([(1, "what an idiot he is")], "id long, text string")
    for copies in ([(1, "you are an idiot my friend")] * 400, [(1, f"you are an idiot my friend {i}") for i in range(400)]):
        model = toxicity.train(spark.createDataFrame(rows + copies, "label int, text string"))
        assert toxicity.tag(text, model).first().score > 0.5


def test_marginals_match_all_paths():
    draw = np.random.default_rng(1)
    odds, moves = np.exp(draw.normal(size=(3, 5))), np.exp(draw.normal(size=(2, 2)))
    chance = toxicity._marginals(odds, moves)[0]
    for row in range(3):
        total, toxic = 0.0, np.zeros(5)
        for path in range(32):
            tags = [path >> t & 1 for t in range(5)]
            weight = np.prod([odds[row, t] for t in range(5) if tags[t]]) * np.prod([moves[a, b] for a, b in zip(tags, tags[1:], strict=False)])
            total += weight
            toxic += weight * np.array(tags)
        assert np.allclose(chance[row], toxic / total)


def test_boosted_trees_learn_an_exclusive_or():
    x = np.random.default_rng(2).uniform(size=(800, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = boosting.fit(x[:600], y[:600])
    assert ((model.chance(x[600:]) > 0.5) == y[600:]).mean() > 0.95
