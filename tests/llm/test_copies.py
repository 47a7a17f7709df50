"""Near copies, repeated passages and shared lines against plain versions on the test tables."""

from __future__ import annotations

import collections
import os
import re
import tracemalloc

import pyarrow as pa
import pytest

from settlekit.llm import neardup
from settlekit.llm.lines import drop_shared_lines
from settlekit.llm.neardup import drop_near_copies, near_copies
from settlekit.llm.repeats import drop_repeats
from settlekit.llm.stages import components, lookup
from tests.llm.conftest import prose


def _rows(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return docs, [(r.doc_id, (r.text or "")) for r in docs.collect()]


def _groups(texts, k, percent):
    """The smallest linked id of each document, comparing all pairs that share a shingle."""
    sets = {}
    for i, text in texts:
        words = text.encode().lower().split()
        sets[i] = {tuple(words[n:n + k]) for n in range(max(1, len(words) - k + 1))} if words else set()
    holders = collections.defaultdict(list)
    for i, own in sets.items():
        for s in own:
            holders[s].append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        for j, common in collections.Counter(j for s in own for j in holders[s] if j < i).items():
            if 100 * common >= percent * (len(own) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(own), find(i)) for i, own in sets.items()}


@pytest.mark.parametrize("k", [2, 5])
def test_near_copies_match_all_pairs(spark, sf001, k):
    docs, texts = _rows(spark, sf001)
    found = {r.id: (r.n_shingles, r.component) for r in near_copies(docs, k=k).collect()}
    assert found == _groups(texts, k, 80)


def test_groups_split_into_blocks_lose_no_link(spark):
    base = prose(3, 60).split()
    texts = []
    for i in range(60):  # each copy differs from the last in one word, so that far ones are no longer alike
        base[i] = f"new{i}"
        texts.append((i, " ".join(base)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = near_copies(docs, k=2, block_shingles=600).collect()
    assert {r.id: r.component for r in found} == {i: c for i, (_, c) in _groups(texts, 2, 80).items()}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 900), (900, 500), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 0 for i in range(301)} | {500: 500, 900: 500}


def test_near_copies_of_odd_rows(spark, odd_docs, no_docs):
    found = {r.id: (r.component, r.kept) for r in near_copies(odd_docs).collect()}
    assert found == {i: (i, True) for i in range(1, 7)} | {7: (6, False)}
    kept = drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6]
    assert drop_near_copies(no_docs).count() == 0
    assert neardup.near_copies(no_docs).count() == 0


@pytest.mark.parametrize("width", [50, 7])
def test_repeats_match_a_window_by_window_scan(spark, sf001, width):
    docs, texts = _rows(spark, sf001)
    first, expected = {}, {}
    for i, text in sorted(texts):
        words = text.encode().split()
        gone = set()
        for n in range(len(words) - width + 1):
            if first.setdefault(tuple(words[n:n + width]), i) < i:
                gone.update(range(n, n + width))
        expected[i] = (b" ".join(w for n, w in enumerate(words) if n not in gone).decode(), len(words), len(gone))
    assert {r.id: (r.text, r.n_words, r.n_removed) for r in drop_repeats(docs, width=width).collect()} == expected


def test_repeats_in_monotonous_texts(spark):
    texts = [(1, "la " * 70), (2, "x " + "la " * 55 + "y"), (3, "a b " * 40), (4, "b a " * 30 + "c")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.id: r.n_removed for r in drop_repeats(docs).collect()} == {1: 0, 2: 55, 3: 0, 4: 60}


def test_repeats_of_odd_rows(odd_docs, no_docs):
    found = sorted((r.id or 0, r.n_words, r.n_removed) for r in drop_repeats(odd_docs).collect())
    assert found == [(0, 80, 0), (1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 1, 0), (4, 1, 0), (5, 30_000, 0), (6, 80, 0), (7, 80, 80)]
    assert drop_repeats(no_docs).count() == 0


def test_shared_lines_match_a_plain_count(spark, odd):
    docs, texts = _rows(spark, odd)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
    holders = collections.defaultdict(set)
    for i, text in texts:
        for line in text.split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text in texts:
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in drop_shared_lines(docs).collect()} == expected


def test_shared_lines_of_odd_rows(odd_docs, odd_rows, no_docs):
    left = drop_shared_lines(odd_docs)
    assert left.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
    order = lambda r: str(r)[:60]
    assert sorted((tuple(r)[:5] for r in left.collect()), key=order) == sorted(odd_rows, key=order)
    assert drop_shared_lines(no_docs).count() == 0


def test_columns_of_the_input_may_have_any_name(spark):
    line = "a line that three of the documents share"
    docs = spark.createDataFrame([(i, f"{line}\nown {i}", "mine", i) for i in range(4)], "doc_id long, text string, n_lines string, _word long")
    once = drop_shared_lines(docs, with_counts=False)
    assert once.columns == docs.columns and {r.n_lines for r in once.collect()} == {"mine"}
    twice = drop_shared_lines(drop_shared_lines(docs))
    assert {(r.doc_id, r.n_lines, r.n_dropped, r["_word"]) for r in twice.collect()} == {(0, 1, 0, 0), (1, 1, 0, 1), (2, 1, 0, 2), (3, 2, 0, 3)}
    named = docs.withColumns({"_bits": docs.doc_id, "_in": docs.doc_id})
    assert lookup(named, docs.where("doc_id = 2").select("doc_id"), "doc_id", "left_anti").columns == named.columns


def test_comparing_many_copies_takes_little_memory():
    # made-up texts that differ in their last word
    words = " ".join(f"w{i}" for i in range(350))
    texts = pa.array([f"{words} x{i}" for i in range(5000)])
    tracemalloc.start()
    try:
        root, near = neardup._connected(texts, 5, 80, 0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert near.all() and not root.any() and peak < 40 * 347 * 5000
