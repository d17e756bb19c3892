"""Words of whole texts as arrays.

The text operators look at every word of every document. This module finds
the words of an Arrow string column with array operations on its UTF-8 bytes
and gives each word a 64-bit hash, so no text is taken apart in a Python loop.
A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text hashed at once. It bounds the memory of the intermediate arrays.
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _random.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

IS_BREAK = np.zeros(256, bool)
IS_BREAK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_EXACT = np.where(IS_BREAK, np.uint64(0), _BYTE_VALUES)
_LOWERED = _EXACT.copy()
_LOWERED[65:91] = _EXACT[97:123]


class Words(NamedTuple):
    """The words of a slice of texts. ``first[i]:first[i + 1]`` are the words of
    text ``i``; ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, so that equal low or high bits carry no pattern."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each; a longer text is alone."""
    _, offsets = utf8(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, min(to, len(texts))
        at = to


def words(texts: pa.Array) -> Words:
    """Finds the words of every text."""
    data, offsets = utf8(texts)
    inside = ~IS_BREAK[data]
    begins, ends = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def word_hashes(w: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
    values = _LOWERED if lower else _EXACT
    out = np.zeros(len(w.start), np.uint64)
    longest = int((w.end - w.start).max(initial=1))
    powers = np.full(longest, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    at = 0
    while at < len(out):
        to = max(at + 1, int(np.searchsorted(w.start, w.start[at] + CHUNK_BYTES)))
        begin, end = w.start[at], w.end[min(to, len(out)) - 1]
        starts = w.start[at:to] - begin
        place = np.arange(end - begin) - np.repeat(starts, np.diff(starts, append=end - begin))
        np.minimum(place, longest - 1, out=place)
        out[at:to] = np.add.reduceat(values[w.data[begin:end]] * powers[place], starts)
        at = to
    return mix(out)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` neighbouring words; one for each start, across texts too."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total += hashes[k : len(hashes) - n + 1 + k] * _PLACE[k]
    return mix(total)


def whole_hash(hashes: np.ndarray) -> np.uint64:
    """A hash of a whole sequence that is shorter than a run."""
    return mix(np.array([(hashes * _PLACE[: len(hashes)]).sum() + np.uint64(len(hashes))], np.uint64))[0]
