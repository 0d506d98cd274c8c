"""Find passages that repeat themselves over and over, and keep only their first period.

A run is a stretch of words with a period: words that far apart are the same.  Each text is searched by its
enhanced suffix array, which sorts the text's suffixes by words and knows how many words neighbours share:

1. Where a run with period q ends, its last 2q words are a square whose next word breaks the period.  So the
   suffixes at the square's two halves share exactly q words: they meet in an interval of suffixes with q common
   words, but in different children of it.
2. For every such interval, each suffix of the smaller child looks up the ranks of the suffixes q words before
   and behind it.  One that lies in the other child is the other half.  A suffix is in the smaller child a
   logarithmic number of times at most, and no tree has to be built.
3. Each square is extended to the left as far as the period holds, which gives the run.

All steps are array operations over many short texts at once.  No text leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
#: Words searched together; a longer text is searched alone.
CHUNK_WORDS = 1 << 17


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4... words, up to the level at which all differ.

    ``words`` are numbers below their count.  Suffixes that agree in that many words have equal ranks.  Each level
    has a last entry for the empty suffix.
    """
    n = len(words)
    counts = np.bincount(words, minlength=1)
    rank = np.append((np.cumsum(counts) - counts)[words], -1)
    levels, open_ones, step = [rank], np.flatnonzero(counts[words] > 1), 1
    while len(open_ones):
        # Only suffixes that still share their rank are sorted again, by the rank of what follows.
        pair = rank[open_ones] * (n + 1) + rank[np.minimum(open_ones + step, n)] + 1
        order = np.argsort(pair, kind="stable")
        at, pair = open_ones[order], pair[order]
        new = np.append(True, pair[1:] != pair[:-1])
        old = np.append(True, rank[at[1:]] != rank[at[:-1]])
        place = np.arange(len(at))
        first = np.maximum.accumulate(np.where(new, place, 0))
        moved = first - np.maximum.accumulate(np.where(old, place, 0))
        rank = rank.copy()
        rank[at] += moved
        levels.append(rank)
        open_ones = at[~(new & np.append(new[1:], True))]
        step *= 2
    return levels


def _common(levels: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Number of words that suffixes x and y share, from the ranks of ever shorter pieces."""
    shared = np.zeros(len(x), np.int64)
    open_ones, reached = np.arange(len(x)), []
    for rank in levels:
        open_ones = open_ones[rank[x[open_ones]] == rank[y[open_ones]]]
        reached.append(open_ones)
    for level in reversed(range(len(levels))):
        at = reached[level]
        same = at[levels[level][x[at] + shared[at]] == levels[level][y[at] + shared[at]]]
        shared[same] += 1 << level
    return shared


def _common_before(levels: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Number of equal words directly before x and before y (x < y)."""
    shared = np.zeros(len(x), np.int64)
    for level in reversed(range(len(levels))):
        a, b = x - shared - (1 << level), y - shared - (1 << level)
        same = (a >= 0) & (levels[level][np.maximum(a, 0)] == levels[level][np.maximum(b, 0)])
        shared[same] += 1 << level
    return shared


def _children(shared: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the two children that meet at each rank ``at`` begin and end.

    ``shared[r]`` is the number of words that the suffixes of ranks r - 1 and r share.  The left child ends before
    ``at``, and the right one begins there.  Of equal minima in an interval the first one parts it.
    """
    lows = [shared]
    grouped = np.flatnonzero(shared == 0)
    longest = int(np.diff(np.append(grouped, len(shared))).max(initial=1))
    while 2 << len(lows) <= 2 * longest:
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    depth, begin, end = shared[at], at.copy(), at + 1
    for level in reversed(range(len(lows))):
        low, width = lows[level], 1 << level
        a = begin - width
        begin = np.where((a >= 0) & (low[np.maximum(a, 0)] > depth), a, begin)
        fits = end < len(low)
        end = np.where(fits & (low[np.minimum(end, len(low) - 1)] >= depth), end + width, end)
    return begin - 1, end


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """All runs among ``words`` (numbers below their count), as rows of start, length and smallest period.

    A run has at least ``min_words`` words and ``min_periods`` (2 or more) periods, and cannot be extended.
    """
    if len(words) < 2:
        return np.zeros((0, 3), np.int64)
    levels = suffix_ranks(words)
    rank = levels[-1][:-1]
    suffix = np.empty_like(rank)
    suffix[rank] = np.arange(len(rank))
    shared = np.zeros(len(rank), np.int64)
    alike = np.flatnonzero(words[suffix[1:]] == words[suffix[:-1]]) + 1
    shared[alike] = _common(levels, suffix[alike - 1], suffix[alike])

    begin, end = _children(shared, alike)
    left = alike - begin <= end - alike
    first, size = np.where(left, begin, alike), np.where(left, alike - begin, end - alike)
    node = np.repeat(np.arange(len(alike)), size)
    at = suffix[np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size) + first[node]]
    period = shared[alike][node]
    other, other_end = np.where(left, alike, begin)[node], np.where(left, end, alike)[node]
    squares = []
    for near, start in ((at + period, at), (at - period, at - period)):
        inside = np.flatnonzero((near >= 0) & (near < len(rank)))
        r = rank[near[inside]]
        inside = inside[(r >= other[inside]) & (r < other_end[inside])]
        squares.append(np.stack([start[inside], period[inside]]))
    start, period = np.concatenate(squares, 1)

    before = _common_before(levels, start, start + period)
    runs = np.stack([start - before, before + 2 * period, period], 1)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_periods * period)]
    # A run also has all multiples of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]]


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """A number for every word of some texts; only equal words of the same text have equal ones."""
    numbers: list[int] = []
    first = 0
    for words in texts:
        known: dict[bytes, int] = {}
        numbers += [known.setdefault(w, first + len(known)) for w in words]
        first += len(known)
    return np.array(numbers, np.int64)


def _search(batches: Iterator[pa.RecordBatch], min_words: int, min_periods: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, texts, held = 0, [], 0
        for i, text in enumerate(batch.column("text")):
            # Like the words here, those of bytes.split end at space and the controls tab to carriage return.
            texts.append((text.as_py() or b"").split())
            held += len(texts[-1])
            if held >= CHUNK_WORDS or i + 1 == batch.num_rows:
                yield _described(batch.column("doc_id").slice(first, len(texts)), texts, min_words, min_periods)
                first, texts, held = i + 1, [], 0


def _described(ids: pa.Array, texts: list[list[bytes]], min_words: int, min_periods: int) -> pa.RecordBatch:
    runs = find_runs(_numbered(texts), min_words, min_periods)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    bounds = np.append(0, np.cumsum(sizes))
    cuts = np.searchsorted(runs[:, 0], bounds)
    dropped = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped) == 0
    runs[:, 0] -= np.repeat(bounds[:-1], np.diff(cuts))
    collapsed = []
    for words, a, some in zip(texts, bounds.tolist(), np.diff(cuts).tolist()):
        rest = [w for w, k in zip(words, kept[a : a + len(words)].tolist()) if k] if some else words
        collapsed.append(b" ".join(rest).decode())
    structs = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), structs), pa.array(collapsed, pa.string())],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every text, and the text without their repeats: ``doc_id, n_words, runs, collapsed`` per row.

    ``runs`` lists ``start`` (word number), ``length`` and ``period`` by start and length.  ``collapsed`` has the
    words that no run holds behind its first period, joined by single spaces.  A null text has no words; equal
    rows give equal results, and ids may be null.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        lambda batches: _search(batches, min_words, min_periods),
        f"doc_id {id_type}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    )
