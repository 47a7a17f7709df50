"""Nearest vectors, benchmark items, personal data and archives."""

from __future__ import annotations

import hashlib
import os
import re
import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlekit.llm import jobs, pii
from settlekit.llm.decontaminate import benchmark_leaks, drop_leaks
from settlekit.llm.neighbours import nearest
from settlekit.llm.warc import read_archives, write_archives
from tests.llm.conftest import prose


def test_nearest_vectors_reach_the_recall(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    found = nearest(table, table.where("vec_id % 50 = 0"), block_rows=700).toPandas()
    rows = table.toPandas()
    x = np.stack(rows.embedding).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q, own in found.groupby("query_id"):
        score = x @ x[rows.vec_id == q][0]
        score[rows.vec_id == q] = -2
        hits += len(set(rows.vec_id[np.argsort(-score)[:5]]) & set(own.id))
        assert list(own.sort_values("rank")["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, [score[rows.vec_id == i][0] for i in own.id], atol=1e-12)
    assert hits / len(found) >= 0.95


def test_odd_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(9)] + [(10, [0.0, 0.0]), (11, None), (12, [1.0, None]), (13, [float("nan"), 1.0]),
                                                  (14, [0.0, 1.0]), (15, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (3, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id in (0, 3, 10, 14, 15)")).collect()
    by = {q: [(r.rank, r.id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in {r.query_id for r in found}}
    assert by == {0: list(enumerate([1, 2, 3, 4, 5], 1)), 3: list(enumerate([0, 1, 2, 4, 5], 1)), 14: list(enumerate([0, 1, 2, 3, 4], 1))}
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_verbatim_items_are_found(spark, sf001):
    docs, items = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("documents", "benchmark"))
    plain = lambda t: " ".join((t or "").lower().replace("ß", "ss").split())
    expected = {(d.doc_id, i.item_id) for i in items.collect() for d in docs.collect() if plain(i.text) in plain(d.text)}
    assert {(r.id, r.item_id) for r in benchmark_leaks(docs, items).collect()} == expected
    assert drop_leaks(docs, items).count() == docs.count() - len({d for d, _ in expected})


def test_changed_questions_need_consistent_slots(spark, odd_docs, no_docs):
    item = "Every day the baker {0} bakes 12 loaves and {0} sells 7 of them while the baker {1} sells 3 kg of rolls"
    items = spark.createDataFrame([(1, item.format("Anna", "Bob"))], "item_id long, text string")
    # made-up variants: other names and numbers, and one that mixes the names up
    texts = [(1, item.format("Mia", "Tom").replace("12", "15").upper().replace("MIA", "Mia")), (2, "So. " + item.format("Mia", "Tom").replace("7", "9").replace("kg", "pounds")),
             (3, item.format("Mia", "Tom").replace("Mia sells", "Tom sells")), (4, item.format("Anna", "Bob"))]
    found = {r.id: r.changed for r in benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()}
    assert found.get(2) is True and found.get(4) is False and 3 not in found
    assert benchmark_leaks(odd_docs, items).count() == benchmark_leaks(no_docs, items).count() == 0
    assert drop_leaks(odd_docs, items).count() == drop_leaks(odd_docs, items.limit(0)).count() == 9


def test_items_with_extra_missing_or_longer_names_are_found(spark):
    item = ("Every morning the old baker Anna bakes 12 loaves of dark bread and then Anna carries 7 of them "
            "over the bridge to the market where her friend Bob buys 3 kg of fresh rolls for his guests")
    words = item.split()
    # made-up variants: a word more, a word less, a name of two words, an unrelated half
    texts = [" ".join([*words[:18], "slowly", *words[18:]]), " ".join(words[:17] + words[18:]), item.replace("Anna", "Mia Lou").replace("12", "15"),
             " ".join(words[:14]) + " " + prose(3, 20), prose(4, 300) + " " + " ".join([*words[:18], "slowly", *words[18:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.id: r.changed for r in found} == {0: False, 1: False, 2: True, 4: False}


def test_short_items_and_lists_of_numbers_are_found(spark):
    items = ["Sort the numbers 14 3 27 9 41 6 18 2 33 in ascending order", "What is the capital of France?", "Ask Anna Maria Lopez",
             "We add 3 apples"]
    # made-up documents around the items, and others with a list or a name of their own
    texts = [f"{prose(1, 40)} {items[0]}. {prose(2, 40)}", f"{prose(3, 40)} {items[1].upper()} {prose(4, 40)}", f"{prose(5, 9)} {items[2]} {prose(6, 9)}",
             f"{prose(7, 40)} the numbers 5 8 1 7 4 12 19 22 31 {prose(8, 40)}", f"{prose(5, 9)} ask Tom Miller {prose(6, 9)}", "We add 5 apples",
             f"{prose(1, 9)}. What is the capital of Spain? {prose(2, 9)}", None, "", "14 3"]
    found = benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.id, r.item_id, r.changed) for r in found} == {(0, 0, False), (1, 1, False), (2, 2, False), (5, 3, True), (6, 1, True)}


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


@pytest.mark.parametrize("text", ["a@b.c@d.e f@g a@@b.c é@x.y", "a.b@c-d.e.f. @x.y z@x.y..z", "1@2.3.4.5@6.7", "@", "x@y.z" * 3])
def test_addresses_equal_those_of_one_pattern(text):
    assert [s[:2] for s in pii.certain(text) if s[2] == "email"] == [m.span() for m in EMAIL.finditer(text)]


def test_personal_data_and_redaction(spark, odd_docs, no_docs):
    # made-up contact details; the second card number fails its check digit
    text = "Mail ann@site.example or +1 (555) 010-9999, card 4111 1111 1111 1111, not 4111 1111 1111 1112, from 10.0.0.256 to 10.0.0.25."
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = pii.find_personal_data(docs)
    assert [(s.kind, text[s.start:s.end]) for s in found.where("id = 1").first().spans if s.certain] == [
        ("email", "ann@site.example"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25")]
    assert pii.redact(docs, found).where("doc_id = 1").first().text == (
        "Mail [email] or [phone], card [card], not 4111 1111 1111 1112, from 10.0.0.256 to [ip].")
    assert pii.find_personal_data(odd_docs).count() == 9 and pii.find_personal_data(no_docs).count() == 0


def test_disguised_addresses_are_found(spark):
    # made-up addresses: plain ones to learn from, then disguised ones and phrases that only look alike
    plain = [f"{prose(i, 6)} write to {prose(i + 500, 1)}@{prose(i + 900, 1)}.{('com', 'org', 'example')[i % 3]} or log in at host 10.{i}.7.{i % 250} {prose(i, 3)}"
             for i in range(300)]
    hidden = ["jane.roe at mailbox dot com", "jane(at)mailbox(dot)org", "jane@mailbox(dot)com", "10[.]0[.]0[.]1"]
    others = ["We stay at home. He leaves.", "look at that dot nowhere", "Steps 1. 2. 3. 4 follow"]
    texts = plain + [f"Please write to {h} today" for h in hidden] + others
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("id >= 300").collect()
    assert {r.id - 300: [texts[r.id][s.start:s.end] for s in r.spans if not s.certain] for r in found} == {
        **{i: [h] for i, h in enumerate(hidden)}, **{i: [] for i in range(4, 7)}}


def test_judges_learn_from_every_example(spark):
    # made-up features: right ones, wrong ones, and 16 among 30,000 that are wrong for another reason
    scanned = spark.range(30_016).selectExpr("id", """array(named_struct('kind', 'ip', 'start', 0L, 'end', 9L,
        'known', cast(id < 15000 as int), 'features', transform(sequence(0, 13), i -> case
            when id >= 15000 and id < 30000 and i = 2 then 5 when id >= 30000 and i = 4 then 7 else 1 end))) loose""")
    judge, threshold = pii._judges(scanned, 0.98)["ip"]
    right, wrong, rare = judge.chance(np.array([[1] * 14, [1, 1, 5, *[1] * 11], [1] * 4 + [7] + [1] * 9]))
    assert 0.5 <= threshold <= right and max(wrong, rare) < 0.5


def test_judges_are_asked_once_a_batch():
    class Judge:
        asked = 0

        def chance(self, x):
            self.asked += 1
            return x[:, 0] / 10

    span = lambda kind, start, end, likely: {"kind": kind, "start": start, "end": end, "known": None, "features": [likely] * 14}
    sure = [[{"kind": "email", "start": 0, "end": 9}], [], [], []]
    fresh = [[span("phone", 5, 12, 9), span("phone", 20, 30, 7)], [span("card", 0, 9, 8), span("phone", 0, 9, 8), span("phone", 9, 12, 4)], [],
             [span("ip", 0, 9, 9)]]
    batch = pa.RecordBatch.from_arrays([pa.array(range(4)), pa.array(sure, pa.list_(pii._SPAN)), pa.array(fresh, pa.list_(pii._LOOSE))],
                                       names=["id", "sure", "fresh"])
    judges = {"email": (Judge(), 0.5), "ip": (Judge(), 2.0), "card": (Judge(), 0.5), "phone": (Judge(), 0.5)}
    found, = pii._judge(iter([batch]), SimpleNamespace(value=judges))
    assert [[(s["kind"], s["start"], s["certain"]) for s in own] for own in found["spans"].to_pylist()] == [
        [("email", 0, True), ("phone", 20, False)], [("card", 0, False)], [], []]
    assert {kind: judge.asked for kind, (judge, _) in judges.items()} == {"email": 0, "ip": 0, "card": 1, "phone": 1}


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    """The four formats, each by one pattern and its check."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    double = lambda d: sum(divmod(2 * int(d), 10))
    luhn = lambda n: sum(double(d) if i % 2 else int(d) for i, d in enumerate(reversed(n))) % 10 == 0
    rules = (("email", EMAIL, lambda m: True),
             ("ip", re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= len(digits(m)) <= 15))
    found = [(m.start(), rank, name, m.end()) for rank, (name, rule, good) in enumerate(rules) for m in rule.finditer(text) if good(m)]
    return [(a, name, b) for a, _, name, b in sorted(found)]


def test_personal_data_report(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    for r in jobs.personal_data(spark, sf001).collect():
        own = plain_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in own) for k in pii.KINDS]
        listed = [f"{k}:{a}:{b}" for a, k, b in own]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest() and set(listed) - {""} <= set(r.spans.split(","))


@settings(deadline=None, max_examples=400)
@given(st.text("0159.+- @ab()", max_size=60))
def test_rules_equal_plain_patterns(text):
    assert sorted((a, k, b) for a, b, k in pii.certain(text)) == sorted(plain_spans(text))


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from([" at ", " ", "@", "(at)", "[at]", "(dot)", " dot ", ".", "ab", "c.de", "x" * 70, "12", "345", "4111", "00", "+", "(", ")",
                                 "-", "/", "_", "[.]", "10.0.0.1", "\n", "é"]), max_size=14).map("".join))
def test_looser_formats_equal_their_plain_patterns(text):
    found = sorted((kind, *m.span()) for kind, m in pii._loose_matches(text))
    assert found == sorted((kind, *m.span()) for kind, form in pii._PROPOSED.items() for m in form.finditer(text))


def test_text_without_longer_numbers_reaches_no_format(monkeypatch):
    for name in ("_RULES", "_PROPOSED"):
        monkeypatch.setattr(pii, name, dict.fromkeys(getattr(pii, name)))  # any use of a format fails
    text = "In 2024 we had 12 apples (3 of them green) and 1,500 pears. "
    assert pii.certain(text) == list(pii._proposals(text, [])) == []


def test_long_runs_of_digits_take_little_time():
    for text in ("7" * 1_000_000, "1." * 500_000, "+1" * 500_000, "12 " * 300_000):
        began = time.monotonic()
        found = pii.certain(text)
        assert time.monotonic() - began < 5 and all(b <= len(text) for _, b, _ in found)


def test_dates_and_lists_are_no_telephone_numbers(spark):
    # made-up numbers: some to learn from, then dates, lists and one more number
    known = [f"{prose(i, 5)} call +{1 + i % 9} {200 + i % 700} {100 + i} {1000 + i} or 0{200 + i % 700} {100 + i} {1000 + i} at {prose(i + 400, 4)}" for i in range(300)]
    others = ["It began 2024-01-15 12 30 45 and ended", "on 15.01.2024 12.30.45 we left", "the rows 11 22 33 44 55 66 77 88 99 11 22 33 are full"]
    texts = [*known, *others, "Please call 0301 555 0199 today"]
    found = {r.id: r.spans for r in pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [len(found[i]) for i in (300, 301, 302)] == [0, 0, 0]


@pytest.mark.parametrize("second", ["300", "90", "100000"])
def test_archives_survive_records_inside_pages(spark, scratch, second):
    # a made-up page that holds a whole archive record, and others that hold parts of one
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u", "é" * 60), (2, "u\r\nx", "é" * 60), (3, None, "é" * 60), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
             (7, "u", "x" * 90 + record + "y" * 50), (8, "u", record * 3), (9, "u", "WARC/1.0\r\n"), (None, "u", ""), (10, "u", record * 3)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")  # records then cross the borders of tasks
    try:
        write_archives(df, os.path.join(scratch, "a"), records_per_file=4)
        records = read_archives(spark, os.path.join(scratch, "a"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", second)  # what is read again may be cut elsewhere
        rows = records.collect()
        found = {r.page_id: tuple(r)[1:] for r in rows}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    again = {2: 1, 3: 1, 10: 8}
    assert len(rows) == len(pages)
    assert found == {i: (len(b), hashlib.sha256(b).hexdigest(), "revisit" if i in again else "response", again.get(i))
                     for i, b in ((i, (h or "").encode()) for i, _, h in pages)}
    write_archives(df.limit(0), os.path.join(scratch, "b"))
    assert read_archives(spark, os.path.join(scratch, "b")).count() == 0
