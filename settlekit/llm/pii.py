"""Personal data in texts: certain formats by rule, and likely ones by a trained judge.

Four rules with checks find e-mail addresses, IP addresses, payment cards and
telephone numbers; what they find always counts.  Generators with looser
formats propose more spans: addresses spelt with "at" and "dot", numbers with
other separators or without a country code.  Boosted trees judge those by format
and context.  They learn from the text itself: a proposal that a rule confirms is
an example of its kind, one that breaks the rule's check is a counterexample.
Confirmed e-mail and IP addresses are also rewritten, once as people disguise
them and once as something that only looks alike, since texts have few of these.
Each kind's threshold is calibrated on examples kept from training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from settlekit.llm import boosting
from settlekit.llm.stages import lookup, stored
from settlekit.session import ship_package

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_RULES = {
    # no match starts inside a run of digits where none starts with it; trying would take quadratic time
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_PROPOSED = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,63}"
                        r"(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]{2,63}){1,4}"),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?(?:\.|\[\.\]|\(\.\)) ?[0-9]{1,3}){3}(?![0-9.])"),
    "card": re.compile(r"(?<![0-9A-Za-z])[0-9]{4}(?:[ ._/-]{0,2}[0-9]{4}){2}[ ._/-]{0,2}[0-9]{2,7}(?![0-9A-Za-z])"),
    "phone": re.compile(r"(?<![0-9A-Za-z])(?:\+|00)?\(?[0-9]{1,4}\)?(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){2,5}(?![0-9A-Za-z])"),
}
#: What stands between the name and the site of a proposed e-mail address.
_SIGN = re.compile(r"@|\(at\)|\[at\]| at(?= )")
#: Stretches of the characters that the number formats allow; a card, a telephone number or an IP address has at least seven.
_NUMBERS = re.compile(r"[+(0-9][0-9 ()\[\]._/+-]{6,}")
#: How a disguised address writes its at sign and its dots.
_DISGUISES = {"email": ((" at ", " dot "), ("(at)", "(dot)"), ("[at]", "[dot]"), ("@", "(dot)"), (" (at) ", " (dot) "), (" at ", ".")),
              "ip": (("", "[.]"), ("", "(.)"))}
_ENDING = re.compile(r"(?:\b|_)(?:[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|pro|mobi|coop|museum|travel|jobs|xyz|app|dev|tech|cloud|blog|online|shop|store|site|example|test)$", re.I)
#: Dates and times of day are written like grouped telephone numbers.
_DATE = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}([./-])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])"
                   r"|(?:0?[1-9]|[12][0-9]|3[01])([./-])(?:0?[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2})(?![0-9])")
#: More numbers beside a span: it is a part of a list.
_LISTED_BEFORE, _LISTED_AFTER = re.compile(r"[0-9][,;]?[ ./-]{1,2}$"), re.compile(r"[,;]?[ ./-]{1,2}[0-9]")
#: A plain dot beside a space ends a sentence or numbers a list.
_STOP = re.compile(r"\. | \.")
#: Words near a span that speak for a kind.
_CUES = {
    "email": re.compile(r"mail|contact|write|reach", re.I), "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|credit|debit|payment", re.I), "phone": re.compile(r"phone|call|tel\b|tel[.:]|mobile|fax", re.I),
}


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    own = [int(d) for d in digits[::-1]]
    return (sum(own[::2]) + sum(2 * d - 9 * (d > 4) for d in own[1::2])) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        return all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in re.findall(r"[0-9]+", text))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _name_start(text: str, end: int, first: int) -> int:
    """Where the run of address characters before ``end`` starts, ``first`` at the earliest."""
    while end > first and text[end - 1] in _LOCAL:
        end -= 1
    return end


def _numbers(text: str, forms: dict[str, re.Pattern]) -> Iterator[tuple[str, re.Match]]:
    """Matches of at least seven characters for each number format; text without numbers is passed over once, not once a format."""
    for part in _NUMBERS.finditer(text):
        for kind in _RULES:
            # formats also look at the character after a number
            for match in forms[kind].finditer(text, part.start(), part.end() + 1):
                yield kind, match


def _loose_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    """Leftmost matches without overlap for each of the looser formats."""
    end = 0
    for sign in _SIGN.finditer(text):
        # a match starts with the up to 64 address characters before the sign, or before a space and the sign
        name_end = sign.start() - text.startswith(" ", max(0, sign.start() - 1), sign.start())
        start = _name_start(text, name_end, max(end, name_end - 64))
        match = _PROPOSED["email"].match(text, start) if start < name_end else None
        if match:
            end = match.end()
            yield "email", match
    yield from _numbers(text, _PROPOSED)


def certain(text: str) -> list[tuple[int, int, str]]:
    """What the rules find: leftmost matches without overlap for each kind, less those that fail its check."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        # a match starts where the run of address characters before the sign does
        start = _name_start(text, at, end)
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append((start, end, "email"))
        at = text.find("@", at + 1)
    return found + [(m.start(), m.end(), kind) for kind, m in _numbers(text, _RULES) if _valid(kind, m[0])]


def _likely(own: str) -> bool:
    """Whether a spelt-out e-mail address ends like one; brackets and at signs are not used otherwise."""
    return not _STOP.search(own) and bool(_ENDING.search(own) or re.search(r"[@(\[]", own))


#: Features of a span: whole numbers below ``_VALUES``; larger ones count as the largest.
_FEATURES, _VALUES = 14, 64


def _features(kind: str, own: str, before: str, after: str) -> list[int]:
    digits = re.sub(r"[^0-9]", "", own)
    groups = re.findall(r"[0-9]+", own)
    return [min(int(x), _VALUES - 1) for x in (
        len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        len(own) - len(digits), _valid(kind, own), luhn(digits) if digits else 0,
        bool(_CUES[kind].search(before)), bool(_CUES[kind].search(after)), len(set(digits)),
        bool(re.search(r"[A-Za-z]$", before)), bool(re.match(r"[A-Za-z]", after)),
        bool(re.search(r"\.[A-Za-z]{2,6}$|dot[\])]? ?[A-Za-z]{2,6}$", own)),
        _likely(own) if kind == "email" else kind == "ip" and bool(_STOP.search(own)))]


def _rewritten(text: str, sure: list[tuple[int, int, str]]) -> Iterator[dict]:
    """An example and a counterexample from each confirmed e-mail and IP address."""
    for start, end, kind in sure:
        if kind in _DISGUISES:
            own, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 20]
            at, dot = _DISGUISES[kind][(start + end) % len(_DISGUISES[kind])]
            name, _, site = own.rpartition("@")
            if kind == "ip":
                wrong = own.replace(".", ". ") if start % 2 else own.replace(".", dot) + "999"
            elif start % 2:
                wrong = f"{name} at {site.rpartition('.')[0]}. {site.rpartition('.')[2].title()}"
            else:  # a name where the ending should be
                wrong = f"{name} at {site.rpartition('.')[0].replace('.', ' dot ')} dot {re.sub('[^A-Za-z]', '', name)}less"
            for known, form in ((1, name + at + site.replace(".", dot)), (0, wrong)):
                yield {"kind": kind, "start": start, "end": end, "known": known, "features": _features(kind, form, before, after)}


def _proposals(text: str, sure: list[tuple[int, int, str]]) -> Iterator[dict]:
    """Spans of looser formats with their features; ``known`` says what the rules make of them (2: right, but no example)."""
    spans = {(a, b, k) for a, b, k in sure}
    yield from _rewritten(text, sure)
    for kind, m in _loose_matches(text):
        own, before, after = m[0], text[max(0, m.start() - 40):m.start()], text[m.end():m.end() + 20]
        wrong = not _likely(own) if kind == "email" else bool(_RULES[kind].fullmatch(own)) or not _valid(kind, own)
        if kind == "phone":
            wrong |= bool(_DATE.search(own) or _LISTED_BEFORE.search(before) or _LISTED_AFTER.match(after))
        hit = any(k == kind and a < m.end() and m.start() < b for a, b, k in spans)
        yield {"kind": kind, "start": m.start(), "end": m.end(),
               "known": (2 if kind in _DISGUISES else 1) if hit else 0 if wrong else None,
               "features": _features(kind, own, before, after)}


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_LOOSE = pa.struct([*_SPAN, pa.field("known", pa.int32()), pa.field("features", pa.list_(pa.int32()))])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sure, loose = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            own = certain(text)
            sure.append([{"kind": k, "start": a, "end": b} for a, b, k in own])
            loose.append(list(_proposals(text, own)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sure, pa.list_(_SPAN)), pa.array(loose, pa.list_(_LOOSE))],
                                         names=["id", "sure", "loose"])


def _examples(scanned: DataFrame) -> DataFrame:
    """All proposals whose answer is known, equal ones counted together; every fourth is kept from training."""
    known = scanned.select("id", F.explode("loose").alias("s")).where("s.known in (0, 1)").select("id", "s.*")
    kept = (F.pmod(F.xxhash64("id", "start"), F.lit(4)) == 0).alias("kept")
    return known.groupBy("kind", kept, "known", "features").agg(F.count("*").alias("n"))


def _arrays(rows: Iterator[Row]) -> Iterator[dict[tuple[str, bool], tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The examples of one partition by kind and use: features, answers, counts."""
    parts: dict[tuple[str, bool], list] = {}
    for r in rows:
        parts.setdefault((r.kind, r.kept), []).append((*r.features, r.known, r.n))
    tables = {key: np.array(own, np.int64) for key, own in parts.items()}
    yield {key: (t[:, :-2], t[:, -2], t[:, -1]) for key, t in tables.items()}


def _judges(scanned: DataFrame, precision: float) -> dict[str, tuple[boosting.Boosted, float]]:
    """A trained judge and its threshold for each kind, from all examples; only sums over them leave their tasks."""
    examples = stored(_examples(scanned), "pii")
    totals = examples.groupBy("kind", "known").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).collect()
    found = {(r.kind, r.known): r.n for r in totals}
    out = {kind: (boosting.Boosted(), 2.0) for kind in KINDS}  # none without enough examples of both sorts
    kinds = [kind for kind in KINDS if min(found.get((kind, k), 0) for k in (0, 1)) >= 20]
    if not kinds:
        return out
    # right and wrong ones weigh the same altogether
    share = {kind: np.array([(found[kind, 0] + found[kind, 1]) / 2 / found[kind, k] for k in (0, 1)]) for kind in kinds}
    # each tree takes several passes, so few rows stay in few tasks
    parts = examples.coalesce(1 + sum(r.rows for r in totals) // 20_000).rdd.mapPartitions(_arrays).persist(StorageLevel.MEMORY_AND_DISK)

    def tally(models: list[boosting.Boosted], ends: list[list[int]]) -> np.ndarray:
        def add(total: np.ndarray, part: dict) -> np.ndarray:
            for i, kind in enumerate(kinds):
                if ends[i] and (kind, False) in part:
                    x, y, n = part[kind, False]
                    total[i, :len(ends[i])] += boosting.sums(models[i], ends[i], x, y, n, n * share[kind][y], _VALUES)
            return total
        return parts.treeAggregate(np.zeros((len(kinds), max(map(len, ends)), _FEATURES, _VALUES, 3)), add, np.add)

    judges = boosting.boost([0.0] * len(kinds), tally)

    def grade(total: np.ndarray, part: dict) -> np.ndarray:
        for i, kind in enumerate(kinds):
            if (kind, True) in part:
                x, y, n = part[kind, True]
                np.add.at(total[i], (y, (judges[i].chance(x) * 1000).astype(int)), n)
        return total
    grades = parts.treeAggregate(np.zeros((len(kinds), 2, 1001)), grade, np.add)
    parts.unpersist()
    for kind, judge, own in zip(kinds, judges, grades, strict=True):
        wrong, right = np.cumsum(own[:, ::-1] * share[kind][:, None], axis=1)[:, ::-1]
        good = np.flatnonzero((right > 0) & (right >= precision * (right + wrong)))
        out[kind] = judge, max(0.5, float(good[0]) / 1000) if len(good) else 2.0
    return out


def _judge(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Add to the spans of rules the ``fresh`` proposals that the judges pick; each judge is asked once a batch."""
    judges = shared.value
    for batch in batches:
        spans, fresh = [], batch["fresh"].to_pylist()
        for kind, (judge, threshold) in judges.items():
            asked = [s for own in fresh for s in own if s["kind"] == kind]
            chances = judge.chance(np.array([s.pop("features") for s in asked])) if asked and threshold <= 1 else np.zeros(len(asked))
            for s, chance in zip(asked, chances.tolist(), strict=True):
                s["chance"], s["picked"] = chance, chance >= threshold
        for sure, loose in zip(batch["sure"].to_pylist(), fresh, strict=True):
            own = [s | {"certain": True} for s in sure]
            for s in sorted((s for s in loose if s["picked"]), key=lambda s: (-s["chance"], s["start"])):
                if all(s["end"] <= o["start"] or o["end"] <= s["start"] for o in own):
                    own.append({k: s[k] for k in ("kind", "start", "end")} | {"certain": False})
            spans.append(sorted(own, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, pa.list_(pa.struct([*_SPAN, pa.field("certain", pa.bool_())])))],
                                         names=["id", "spans"])


def find_personal_data(docs: DataFrame, precision: float = 0.98,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The personal data of every row: ``id`` and ``spans``.

    A span has ``kind`` (one of ``KINDS``), ``start`` and ``end`` in characters
    (end exclusive) and ``certain``: true if a rule found it.  They are sorted by
    start, then kind.  Spans of rules may overlap; judged ones overlap nothing.
    Judges learn from all proposals that the rules can tell, and aim at
    ``precision``; where a corpus has under 20 examples or counterexamples of a
    kind, nothing is added to it.  Null and empty texts have no spans.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scanned = stored(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _scan, "id long, sure array<struct<kind: string, start: long, end: long>>, "
               "loose array<struct<kind: string, start: long, end: long, known: int, features: array<int>>>"), "pii")
    judges = spark.sparkContext.broadcast(_judges(scanned, precision))
    fresh = F.filter("loose", lambda s: s["known"].isNull()).alias("fresh")
    return scanned.select("id", "sure", fresh).mapInArrow(
        lambda b: _judge(b, judges), "id long, spans array<struct<kind: string, start: long, end: long, certain: boolean>>")


def _blank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            parts, at = [], 0
            for s in spans or []:
                if s["start"] >= at:
                    parts += [text[at:s["start"]], f"[{s['kind']}]"]
                at = max(at, s["end"])
            texts.append("".join([*parts, text[at:]]) if parts else text)
        yield pa.RecordBatch.from_arrays([batch["rest"], pa.array(texts, pa.string())], names=["rest", "text"])


def redact(docs: DataFrame, found: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with every span of ``found`` replaced by its kind in brackets, all columns kept."""
    rest = F.struct(*(F.col(c) for c in docs.columns if c != text_column)).alias("rest")
    packed = docs.select(F.col(id_column).cast("long").alias("id"), rest, F.col(text_column).alias("text"))
    schema = packed.select("rest", "text").schema
    out = lookup(packed, found.where(F.size("spans") > 0).dropDuplicates(["id"]), "id").mapInArrow(_blank, schema)
    return out.select(*(F.col("text").alias(c) if c == text_column else F.col(f"rest.`{c}`") for c in docs.columns))
