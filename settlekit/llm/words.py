"""Words of Arrow text columns as NumPy arrays, without one Python object per word.

Words are the runs of bytes between ASCII white space (``[^\\x20\\x09-\\x0D]+``).
A column is walked in chunks of whole texts, so the arrays of one chunk stay
small however large the Arrow batch is.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Byte table that lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_MASK = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_S30, _S27, _S31 = np.uint64(30), np.uint64(27), np.uint64(31)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> _S30)) * _A
    x = (x ^ (x >> _S27)) * _B
    return x ^ (x >> _S31)


@dataclass
class Chunk:
    """Some whole texts: rows ``first`` to ``first + n`` of a column.

    ``data`` holds their bytes (and 8 more), ``offsets`` where each text starts;
    ``starts`` and ``ends`` bound the words, and those of text i are
    ``word_offsets[i]`` to ``word_offsets[i + 1]``.
    """
    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts."""
    if not (pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)):
        column = column.cast(pa.large_string() if pa.types.is_string(column.type) else pa.large_binary())
    if column.null_count:
        column = column.fill_null("" if pa.types.is_large_string(column.type) else b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def chunks(column: pa.Array, table: np.ndarray | None = None, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Walk a column in chunks of about ``limit`` bytes, one text at least.

    ``table`` maps every byte first (``LOWER`` lower-cases).
    """
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        own = offsets[row:end + 1] - offsets[row]
        piece = np.zeros(own[-1] + 8, np.uint8)
        piece[:-8] = data[offsets[row]:offsets[end]]
        if table is not None:
            piece[:-8] = table[piece[:-8]]
        yield Chunk(row, piece, own, *_spans(piece[:-8], own))
        row = end


def _spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    word = ~_SPACE[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = word[1:] != word[:-1]
    edge[offsets] = True  # a word never runs from one text into the next
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    keep = word[starts]
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(chunk: Chunk, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each word's bytes; equal words get equal hashes."""
    starts = chunk.starts if starts is None else starts
    ends = chunk.ends if ends is None else ends
    if not len(starts):
        return np.zeros(0, np.uint64)
    eights = np.ndarray((len(chunk.data) - 7,), "<u8", chunk.data.data, strides=(1,))
    size = ends - starts
    h = mix(size.astype(np.uint64) + _B)
    h = mix(h ^ (eights[starts] & _MASK[np.minimum(size, 8)]))
    done, rest = 8, np.flatnonzero(size > 8)
    while len(rest):
        left = size[rest] - done
        h[rest] = mix(h[rest] * _A ^ (eights[starts[rest] + done] & _MASK[np.minimum(left, 8)]))
        done, rest = done + 8, rest[left > 8]
    return h


def owner(offsets: np.ndarray) -> np.ndarray:
    """For each element of a flat array, the index of the slice that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingles(hashes: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words of each text, and their offsets.

    A text with fewer words gives its whole sequence as one; one without words
    gives none.
    """
    n = np.diff(offsets)
    of = owner(offsets)
    left = offsets[1:][of] - np.arange(len(hashes))
    first = (left == n[of]) & (n[of] < k)
    keep = np.flatnonzero((left >= k) | first)
    size = np.minimum(left[keep], k)
    h = mix(size.astype(np.uint64))
    for i in range(k):
        more = size > i
        if more.all():
            h = mix(h * _A + hashes[keep + i])
        elif more.any():
            h[more] = mix(h[more] * _A + hashes[keep[more] + i])
    return h, np.searchsorted(keep, offsets)


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each slice of a flat array and drop its repeats."""
    out, kept = np.empty_like(values), np.zeros(len(offsets), np.int64)
    at = 0
    for i in range(len(offsets) - 1):
        a, b = offsets[i], offsets[i + 1]
        if b > a:
            own = np.sort(values[a:b])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            out[at:at + len(own)] = own
            at += len(own)
        kept[i + 1] = at
    return out[:at], kept


def slice_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each slice, wrapping around for integers; 0 for an empty slice."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)))
    return total[offsets[1:]] - total[offsets[:-1]]


def slice_minima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The minimum of each slice; the type's greatest value for an empty slice."""
    out = np.full(len(offsets) - 1, np.iinfo(values.dtype).max, values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.minimum.reduceat(values, offsets[:-1][filled])
    return out
