"""Filter orders and token round trips against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from settlekit.llm import bpe, filter_audit, jobs
from tests.llm.conftest import prose


def plain_audit(docs: list[tuple], labels: dict) -> Counter:
    """Every order applied to every document, one after the other."""
    first, failed, out = {}, [], Counter()
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}
        failed.append((lang or "", {f for f, bad in fails.items() if bad}, *labels.get(i, (0, 0))))
    for order in map("".join, itertools.permutations("ABCDE")):
        for part, own, good, toxic in failed:
            gone = False
            for step, f in enumerate(order, 1):
                now = f in own and not gone
                counted = {"removed": now, "redundant": f in own and gone, "unique_fails": own == {f}, "good_lost": now and good == 1, "toxic_lost": now and toxic == 1}
                gone |= now
                for name, hit in (counted | {"kept": not gone}).items():
                    out[part, order, step, name] += hit
                out[part, f] += now
    return out


def check_audit(rows, expected, parts) -> None:
    assert len(rows) == 600 * len(parts) == len({(r.part, r.filter_order, r.step) for r in rows}) and {r.part for r in rows} == parts
    for r in rows:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == expected[r.part, r.filter_order, r.step, name]
        assert r.shapley == expected[r.part, r.filter_order[r.step - 1]]


def test_every_order_equals_a_plain_run(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet")).collect() for n in ("documents", "labels"))
    expected = plain_audit([(d.doc_id, d.text, d.lang) for d in docs], {r.doc_id: (r.quality, r.toxic) for r in labels})
    check_audit(jobs.filter_interactions(spark, sf001).collect(), expected, {d.lang or "" for d in docs})


def test_audit_of_odd_rows(spark, odd_docs):
    long = prose(1, 150)
    rows = [(1, long, "en"), (2, long, None), (3, None, ""), (4, "", "en"), (5, "A\x0bB\x85C $", "en"), (6, long.upper(), "x"), (7, "so " * 200, "x"), (8, long, "en")]
    labels = [(1, 1, 0), (2, 1, 1), (5, None, 1), (6, 0, None), (99, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS mask", "'z' AS part", "2 AS digest")
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    check_audit(filter_audit.audit(docs, marked).collect(), plain_audit(rows, {i: own for i, *own in labels}), {"", "en", "x"})
    assert filter_audit.audit(docs.limit(0), marked).count() == 0
    counted = filter_audit.cells(odd_docs, marked, part_column="keys").groupBy().sum("n").first()[0]
    assert counted == odd_docs.count()


def _tokenizer(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return open(path, encoding="utf-8").read(), Tokenizer.from_file(path)


WORDS, BYTES = _tokenizer("word_bpe_49k.json"), _tokenizer("byte_bpe_50k.json")
OWN = [(bpe.PairMerger(definition), whole) for definition, whole in (WORDS, BYTES)]
PARTS = st.sampled_from(["a", "the", "ing", "é", "4", "€", "\xa0", " ", "\n", "\x85", "\x1c", " ", "​", "́", "'s", "ΑΣ", "İ", "中文", "🙂", "_",
                         "<|endoftext|>", "<|startoftext|>", "QUICK"])


@settings(deadline=None, max_examples=500)
@given(st.lists(PARTS, max_size=14).map("".join))
def test_ids_and_texts_equal_those_of_the_library(text):
    for own, whole in OWN:
        ids = whole.encode(text, add_special_tokens=False).ids
        found = own.ids(text.encode())
        assert np.frombuffer(found, "<u4").tolist() == ids
        assert own.decode(found) == whole.decode(ids, skip_special_tokens=False)


def test_a_very_long_word_is_merged_like_any_other():
    text = "".join(prose(5, 30_000).split())
    for own, whole in OWN:
        assert np.frombuffer(own.ids(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_memory_does_not_grow_with_the_number_of_distinct_words():
    for definition, whole in (WORDS, BYTES):
        own = bpe.PairMerger(definition)
        own.remembered = 1000
        own.ids(b"the usual words")
        tracemalloc.start()
        for at in range(0, 40_000, 100):
            text = "the usual words " + " ".join(f"w{i}x" for i in range(at, at + 100))
            assert np.frombuffer(own.ids(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        held = tracemalloc.get_traced_memory()[0]
        tracemalloc.stop()
        assert held < 2_000_000


def test_token_report_equals_the_library(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    whole, found = WORDS[1], jobs.token_round_trip(spark, sf001).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = whole.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(whole.decode(ids, skip_special_tokens=False).encode()).hexdigest())


def test_odd_rows_are_encoded_with_all_columns(odd_docs, no_docs):
    rows = bpe.decode(bpe.encode(odd_docs.selectExpr("*", "'mine' AS ids"))).collect()
    assert len(rows) == 9 and rows[0].ids == b"" and rows[0].decoded == "" and rows[3].decoded == "one</w>"
    assert set(rows[0].asDict()) == {*odd_docs.columns, "ids", "decoded"}
    assert bpe.decode(bpe.encode(no_docs)).count() == 0
