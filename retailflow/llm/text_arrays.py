"""Texts as numpy arrays: bytes, words and polynomial hashes of any span, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_powers = (np.ones(1, _U), np.ones(1, _U))


class Texts(NamedTuple):
    """Consecutive texts: row numbers of the first and past the last, their bytes, and each one's bounds there."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The UTF-8 bytes of a text column in chunks of whole texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string() if pa.types.is_string(column.type) else column.type).fill_null("")
    n = len(column)
    if not n:
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        part = bounds[first : last + 1]
        yield Texts(first, last, data[part[0] : part[-1]], part - part[0])
        first = last
    release_memory()


def release_memory() -> None:
    """Return memory that Arrow keeps for later batches; idle Python workers would hold it beside the next stage."""
    pa.default_memory_pool().release_unused()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, _U)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


class SpanHashes:
    """Polynomial hashes of all prefixes of some bytes, from which that of any span follows at once."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._prefix = np.zeros(len(data) + 1, _U)
        np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=self._prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Unmixed hashes of the spans from ``starts`` up to ``ends``; equal spans have equal hashes."""
        return (self._prefix[ends] - self._prefix[starts]) * self._inverse[starts]

    def windows(self, width: int) -> np.ndarray:
        """Unmixed hashes of all spans of ``width`` bytes, by start."""
        n = len(self._prefix) - width
        if n <= 0:
            return np.zeros(0, _U)
        return (self._prefix[width:] - self._prefix[:n]) * self._inverse[:n]


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word with A-Z in lower case, and where each text's words begin (and the last ones end)."""
    data = _LOWER[texts.data]
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(data))]
    starts[edges] = inside[edges]  # a text's first word starts anew even if the text before ends in a word
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return mix(SpanHashes(data)(begin, end)), np.searchsorted(begin, texts.bounds)


def shingle_sets(texts: Texts, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``width`` words of each text, as hashes, and where each text's begin.

    A text of fewer words has one shingle, the whole sequence; a text without words has none.
    """
    words, at = word_hashes(texts)
    n = len(words) - width + 1
    rolled = np.zeros(max(n, 0), _U)
    for k in range(width if n > 0 else 0):
        rolled = (rolled + words[k : k + n]) * _U(_BASE)
    rolled = mix(rolled)
    sets = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            whole = int(b - a)
            for w in words[a:b].tolist():
                whole = (whole + w) * _BASE & 0xFFFFFFFFFFFFFFFF
            sets.append(mix(np.array([whole], _U)))
        else:
            sets.append(np.zeros(0, _U))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else np.zeros(0, _U), np.append(0, np.cumsum(sizes))
