"""Packing plans, token ids and the places of pieces."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from settlekit.llm.packing import pack, plan
from settlekit.llm.tokens import WordTokenizer


def _file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(deadline=None, max_examples=200)
@given(st.integers(1, 40).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=60))))
def test_every_piece_gets_one_place_without_gaps(case):
    capacity, lengths = case
    counts = np.bincount(lengths, minlength=capacity + 1)
    places, sequences = plan(counts)
    filled, seen = {}, np.zeros(capacity + 1, int)
    for length, first, many, sequence, offset in places:
        assert first == seen[length]
        seen[length] += many
        for i in range(many):
            filled.setdefault(sequence + i, []).append((offset, length))
    assert (seen == counts).all() and len(filled) == sequences
    for own in filled.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity


def test_reduction_finds_full_sequences_that_best_fit_misses():
    counts = np.bincount([6, 4, 5, 5, 7, 3], minlength=11)
    assert plan(counts)[1] == 3


def test_ids_equal_those_of_the_whole_text():
    own, whole = WordTokenizer(open(_file(), encoding="utf-8").read()), Tokenizer.from_file(_file())
    assert own.by_word
    for text in ["It's  we'll 12.5% naïve\xa0café", "<|endoftext|>a b", "ΑΣ ΟΔΟΣ ́x", "a\x1cb \x01 \x85", "", "İI ½ $$$the%%%"]:
        assert np.frombuffer(own.ids(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


SHARED = WordTokenizer(open(_file(), encoding="utf-8").read()), Tokenizer.from_file(_file())
PARTS = st.sampled_from(["4", "€", "é", "caf", " ", "\xa0", "\u2003", "\u3000", "\u202f", "\x85", "\x1c", "\n", "\u0301", "Ω", "the"])


@settings(deadline=None, max_examples=1000)
@given(st.lists(PARTS, max_size=16).map("".join))
def test_ids_beside_wide_spaces_by_one_worker(text):
    own, whole = SHARED
    assert np.frombuffer(own.ids(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_rebuild_every_document(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    whole, rows = Tokenizer.from_file(_file()), pack(docs, with_ids=True).collect()
    parts, sequences = {}, {}
    for r in rows:
        assert r.length == len(r.ids) // 4 <= 4096 and zlib.crc32(r.ids) == r.ids_crc32
        parts.setdefault(r.id, []).append((r.piece, r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(own)])]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / 4096 + 1
    for doc in docs.limit(50).collect():
        own = b"".join(ids for _, _, ids in sorted(parts[doc.doc_id]))
        assert np.frombuffer(own, "<u4").tolist() == [*whole.encode(doc.text or "", add_special_tokens=False).ids, 1]


def test_odd_rows_are_all_packed(odd_docs, no_docs):
    rows = pack(odd_docs).collect()
    assert sum(r.piece == 0 for r in rows) == 9
    assert {r.id: r.length for r in rows if r.id in (1, 2, 3)} == {1: 1, 2: 1, 3: 1}
    assert pack(no_docs).count() == 0
