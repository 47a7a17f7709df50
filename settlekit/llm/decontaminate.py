"""Finding benchmark questions in documents, also with other numbers, names or units.

Both sides are brought to templates: numbers, names and units become typed
placeholders, everything else a lower-case word without outer punctuation.  A
name of several words is one placeholder.  Windows of template words are joined
by hash.  Matches are lined up along the question; extra, missing or moved words
only shift the line, and shifted pieces of one region count together.  What
stands in the slots must be consistent: one value of the question always answers
to one value of the document.  Windows with few plain words would match any list
of numbers or names, so they are joined by what stands in their slots as well.

A benchmark's window hashes also set bits in marks of a fixed size, which go to
every task; a document's window without its bit matches nothing and never
leaves the task that reads it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm import words as W
from settlekit.llm.stages import MARK_BITS, lookup
from settlekit.session import ship_package

#: Words that name a unit when they follow a number.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
         "mg", "g", "kg", "gram", "grams", "ounce", "ounces", "pound", "pounds", "ton", "tons",
         "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
         "month", "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent", "cents",
         "percent", "degrees", "meter", "meters", "metre", "metres")

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (1, 2, 3))
_VALUES = np.uint64(0x9E3779B97F4A7C15)


def _plain(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and Latin-1 letters in UTF-8 bytes; a sharp s becomes ss."""
    out = W.LOWER[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    second = data[lead + 1]
    upper = lead[(second >= 0x80) & (second <= 0x9E) & (second != 0x97)] + 1
    out[upper] += 0x20
    sharp = lead[second == 0x9F]
    out[sharp] = out[sharp + 1] = ord("s")
    return out


def _units() -> np.ndarray:
    chunk = next(W.chunks(pa.array([" ".join(UNITS)])))
    return W.word_hashes(chunk)


def _words(chunk: W.Chunk, units: np.ndarray):
    """Words of a chunk without outer punctuation: hashes, kinds (0: a plain word), likely names, bounds, and offsets by text."""
    data, starts, ends = chunk.data, chunk.starts.copy(), chunk.ends.copy()
    closes = np.isin(data[ends - 1], np.frombuffer(b".!?:;\"", np.uint8)) if len(ends) else np.zeros(0, bool)
    for edge, step in ((starts, 1), (ends, -1)):
        rest = np.arange(len(starts))
        while len(rest := rest[(starts[rest] < ends[rest]) & _PUNCTUATION[data[edge[rest] - (step < 0)]]]):
            edge[rest] += step
    full = starts < ends
    first_of_text = np.zeros(len(starts) + 1, bool)
    first_of_text[chunk.word_offsets[:-1]] = True
    opens = first_of_text[:-1] | np.concatenate(([True], closes[:-1]))[:len(starts)]
    starts, ends, opens = starts[full], ends[full], opens[full]
    offsets = np.concatenate(([0], np.cumsum(full)))[chunk.word_offsets]
    plain = W.Chunk(chunk.first, _plain(data), chunk.offsets, starts, ends, offsets)
    hashes = W.word_hashes(plain)
    kind = np.zeros(len(starts), np.uint64)
    number = _DIGIT[data[starts]]
    kind[number] = _NUMBER
    kind[1:][number[:-1] & np.isin(hashes[1:], units)] = _UNIT
    upper, after = data[starts], data[starts + 1]
    name = (upper >= 65) & (upper <= 90) & (ends - starts > 1) & ~((after >= 65) & (after <= 90)) & ~opens & (kind == 0)
    return hashes, kind, name, starts, ends, offsets


def _template(words: tuple, names: bool):
    """Template words of a chunk: hashes, kinds, and offsets by text; names are plain words on request.

    Then hashes with the slots' values, the first word of each (and the end), and the bounds of all words.
    """
    hashes, kind, name, starts, ends, offsets = words
    if names:
        kind = np.where(name, _NAME, kind)
    joined = np.zeros(len(starts) + 1, bool)
    joined[1:-1] = (kind[1:] == _NAME) & (kind[:-1] == _NAME)
    joined[offsets] = False
    first = np.flatnonzero(~joined)
    own = first[:-1]
    values = hashes
    if len(own) < len(hashes):
        later = np.flatnonzero(joined)
        values = hashes.copy()
        values[later] = W.mix(hashes[later] + (later - own[np.searchsorted(own, later) - 1]).astype(np.uint64))
        values = W.slice_sums(values, first)
    return np.where(kind > 0, kind, hashes)[own], kind[own], np.searchsorted(first, offsets), values, first, starts, ends


def _value_keys(values: np.ndarray, place: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of windows with the values of their slots."""
    h = W.mix(size.astype(np.uint64) + _VALUES)
    for i in range(size.max(initial=0)):
        more = size > i
        h[more] = W.mix(h[more] * _VALUES + values[place[more] + i])
    return h


def _windows(batches: Iterator[pa.RecordBatch], width: int, sizes: tuple[int, ...], marks) -> Iterator[pa.RecordBatch]:
    """Windows of each of the ``sizes``; a text with fewer words is one window."""
    units = _units()
    bits = None if marks is None else np.unpackbits(marks.value.view(np.uint8), bitorder="little").view(bool)
    for batch in batches:
        for c in W.chunks(batch.column(1)):
            words = _words(c, units)
            for names in (True, False) if words[2].any() else (True,):  # a copy can stand where its first word looks like a name
                template = _template(words, names)
                for longest in sizes:
                    yield _keyed(batch.column(0).slice(c.first, c.n), c, template, width, longest, bits)


def _keyed(ids: pa.Array, c: W.Chunk, template: tuple, width: int, longest: int, bits: np.ndarray | None) -> pa.RecordBatch:
    hashes, kind, offsets, values, first, starts, ends = template
    keys, at = W.shingles(hashes, offsets, longest)
    n = np.diff(offsets)
    text = W.owner(at)
    place = np.arange(len(keys)) - np.repeat(at[:-1] - offsets[:-1], np.diff(at))
    size = np.minimum(longest, n[text])
    slots = np.concatenate(([0], np.cumsum(kind > 0)))
    filled = slots[place + size] - slots[place]
    few = 2 * (size - filled) < width
    good = np.flatnonzero(~few | ((size == n[text]) & (2 * filled <= size)))
    few = np.flatnonzero(few)
    keys = np.concatenate((keys[good], _value_keys(values, place[few], size[few])))
    good = np.concatenate((good, few))
    if bits is not None:
        marked = bits[np.mod(keys.view(np.int64), MARK_BITS)]
        keys, good = keys[marked], good[marked]
    text, place, size, filled = text[good], place[good], size[good], filled[good]
    raw = c.data.tobytes() if filled.any() else b""
    own = [[b" ".join(raw[starts[i]:ends[i]] for i in range(first[k], first[k + 1])).decode("utf-8", "replace").lower()
            for k in range(p, p + s) if kind[k]] if f else [] for p, s, f in zip(place, size, filled, strict=True)]
    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(text)), pa.array(place - offsets[text]), pa.array(first[place] - first[offsets[text]]),
        pa.array(keys.view(np.int64)), pa.array(own, pa.list_(pa.string())), pa.array(np.diff(at)[text]),
        pa.array(np.diff(first[offsets])[text]), pa.array(size)],
        names=["id", "place", "word", "key", "slots", "windows", "words", "size"])


_FOUND = "id long, place long, word long, key long, slots array<string>, windows long, words long, size long"


def _one_to_one(pairs: set[tuple[str, str]]) -> bool:
    return len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def _share(lines: dict[int, tuple[list[dict], set]], reach: int, width: int) -> tuple[float, bool]:
    """The greatest share of an item's windows that lines at most ``reach`` words from one of them have together.

    With it, whether their slots have the item's values; of equal shares one with these counts.  Windows between two found
    ones count too if a single word keeps them apart.
    """
    best = (0.0, False)
    for middle in sorted(lines, key=lambda s: (-len(lines[s][0]), s)):
        windows: dict[int, tuple[int, int]] = {}
        places: set[int] = set()
        pairs: set[tuple[str, str]] = set()
        for shift in sorted((s for s in lines if abs(s - middle) <= reach), key=lambda s: (abs(s - middle), s)):
            fresh = [m for m in lines[shift][0] if m["item_word"] not in windows and m["word"] not in places]
            both = pairs.union(*(m["pairs"] for m in fresh))
            if fresh and _one_to_one(both):
                pairs = both
                places.update(m["word"] for m in fresh)
                for m in fresh:
                    own = m["windows"], m["item_place"]
                    windows[m["item_word"]] = min(own, windows.get(m["item_word"], own))
        held = Counter(of for of, _ in windows.values())
        for (of, a), (of_next, b) in pairwise(sorted(windows.values())):
            if of == of_next and 1 < b - a <= width + 1:
                held[of] += b - a - 1
        best = max(best, (min(1.0, sum(n / of for of, n in held.items())), all(a == b for a, b in pairs)))
        if best == (1.0, True):
            break
    return best


def _line_up(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shares, changed = [], []
        for reach, matches in zip(batch["reach"].to_pylist(), batch["matches"].to_pylist(), strict=True):
            by_shift = defaultdict(list)
            for m in matches:
                m["pairs"] = set(zip(m["item_slots"], m["slots"], strict=True))
                by_shift[m["place"] - m["item_place"]].append(m)
            lines = {s: (own, set().union(*(m["pairs"] for m in own))) for s, own in by_shift.items()}
            lines = {s: line for s, line in lines.items() if _one_to_one(line[1])}
            share, same = _share(lines, reach, width)
            shares.append(share)
            changed.append(not same)
        yield pa.RecordBatch.from_arrays([batch["id"], batch["item_id"], pa.array(shares, pa.float64()), pa.array(changed, pa.bool_())],
                                         names=["id", "item_id", "share", "changed"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 8, min_share: float = 0.5,
                    id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    Returns ``id``, ``item_id``, ``share`` (of the item's windows of ``width``
template words that one region of the document has, at least ``min_share``)
    and ``changed`` (true if the region with the greatest share has other
    numbers, names or units than the item).  Case, outer punctuation and white space don't matter.  Null
    and empty texts hold nothing.  An item with fewer words than a window is one
    window.  Where less than half of ``width`` are plain words, numbers, names
    and units must be the item's own, unless the window is all of both texts.
    Rows without an id are ignored; repeated rows count once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = (benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).alias("text")).where("id is not null")
             .mapInArrow(lambda b: _windows(b, width, (width,), None), _FOUND)
             .select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), F.col("word").alias("item_word"), "key",
                     F.col("slots").alias("item_slots"), "windows", "words", "size").distinct())
    marks = np.zeros(MARK_BITS // 64, np.int64)
    sizes = {width}  # and those of items with fewer words
    spot = F.pmod("key", F.lit(MARK_BITS))
    for row in (items.groupBy(F.floor(spot / 64).alias("word"))
                .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {MARK_BITS}) % 64 as int))")).alias("bits"),
                     F.collect_set("size").alias("sizes")).collect()):
        marks[row.word] = row.bits  # at most MARK_BITS / 64 rows
        sizes.update(row.sizes)
    marks = spark.sparkContext.broadcast(marks)
    found = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
             .mapInArrow(lambda b: _windows(b, width, tuple(sorted(sizes)), marks), _FOUND).select("id", "place", "word", "key", "slots"))
    # pieces up to an item's length apart count together; regions overlap, so one of them has all that is near a line
    shift, reach = F.col("place") - F.col("item_place"), F.col("words")
    regions = F.array(2 * F.floor(shift / (4 * reach)), 2 * F.floor((shift + 2 * reach) / (4 * reach)) + 1)
    near = (found.join(items, "key").where(F.size("slots") == F.size("item_slots"))
            .select("id", "item_id", F.explode(regions).alias("region"), "words",
                    F.struct("place", "word", "item_place", "item_word", "windows", "item_slots", "slots").alias("match"))
            .groupBy("id", "item_id", "region").agg(F.max("words").alias("reach"), F.collect_set("match").alias("matches"))
            .where((width + 1) * F.size(F.array_distinct("matches.item_word")) - width >= min_share * F.array_min("matches.windows")))
    lined_up = near.mapInArrow(lambda b: _line_up(b, width), "id long, item_id long, share double, changed boolean")
    return (lined_up.where(F.col("share") >= min_share).groupBy("id", "item_id")
            .agg(F.max("share").alias("share"), F.min_by("changed", F.struct(-F.col("share"), "changed")).alias("changed")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without an id stay."""
    leaks = benchmark_leaks(docs, benchmark, id_column=id_column, **options)
    return lookup(docs, leaks.select(F.col("id").alias(id_column)).distinct(), id_column, "left_anti").select(*docs.columns)
