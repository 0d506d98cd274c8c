"""Find questions and answers of benchmarks in training texts.

All windows of ten benchmark words go into one Aho-Corasick automaton, which reads each text once and finds every
window at every place.  It works on words: each word of the benchmark is a symbol, and all other words are one
more.  So windows that differ in case, punctuation or spacing are equal, and a word's number leads back to its
place in the original text.

The automaton of a large benchmark would not fit into a task.  It is built for one part after another then, and
each pass adds to what the ones before have found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .common import in_parts, plain_text, staged

WINDOW = 10
#: Bytes of benchmark text in one automaton, which takes about a hundred times as much memory.
PART_BYTES = 2_000_000

_OTHER = "\0"
_WORD = re.compile(rb"[^ ]+")
_SPAN = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


class Windows:
    """An automaton of all windows of some items, given as (name, text)."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int = WINDOW):
        self.symbols: dict[bytes, str] = {}
        places: dict[str, set[str]] = {}
        for name, text in items:
            words = plain_text(text or b"").split()
            coded = "".join([self.symbols.setdefault(w, chr(len(self.symbols) + 1)) for w in words])
            for a in range(max(len(coded) - window, 0) + 1 if coded else 0):
                places.setdefault(coded[a : a + window], set()).update([name] if name is not None else [])
        self.automaton = ahocorasick.Automaton()
        for coded, names in places.items():
            self.automaton.add_word(coded, (len(coded), names))
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """First and last word of all windows that occur among ``words``, and the names of their items."""
        found, names = [], set()
        if len(self.automaton):
            for last, (length, items) in self.automaton.iter("".join(map(self.symbols.get, words, repeat(_OTHER)))):
                found.append((last - length + 1, last))
                names |= items
        return found, names


def _merged(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Windows that overlap or follow each other as one."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted(windows):
        if spans and first <= spans[-1][1] + 1:
            spans[-1] = (spans[-1][0], max(last, spans[-1][1]))
        else:
            spans.append((first, last))
    return spans


def _located(text: bytes, plain: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Spans of words with their first character in the original text and the one behind them."""
    places = [m.span() for m in _WORD.finditer(plain)]
    located, chars, at = [], 0, 0
    for first, last in spans:
        start, end = places[first][0], places[last][1]
        begin = chars + len(text[at:start].decode())
        chars, at = begin + len(text[start:end].decode()), end
        located.append((first, last, begin, chars))
    return located


def _scan(batches: Iterator[pa.RecordBatch], items: list[tuple[str | None, bytes | None]], window: int, columns: list[str]) -> Iterator[pa.RecordBatch]:
    windows = Windows(items, window)
    for batch in batches:
        sizes, all_spans, all_names = [], [], []
        for text, spans, names in zip(*(batch.column(c) for c in ("text", "spans", "items"))):
            text = text.as_py() or b""
            plain = plain_text(text)
            words = plain.split()
            found, named = windows.find(words)
            sizes.append(len(words))
            if not found:
                all_spans.append(spans.as_py())
                all_names.append(names.as_py())
                continue
            before = [(s["first_word"], s["last_word"]) for s in spans.as_py()]
            all_spans.append([dict(zip(_SPAN.names, s)) for s in _located(text, plain, _merged(before + found))])
            all_names.append(sorted(named.union(names.as_py())))
        found = {
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array(sizes, pa.int64()),
            "spans": pa.array(all_spans, pa.list_(_SPAN)),
            "items": pa.array(all_names, pa.list_(pa.string())),
            "text": batch.column("text"),
        }
        yield pa.RecordBatch.from_pydict({c: found[c] for c in columns})


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """What every text shares with a benchmark: ``doc_id, n_words, n_hit, items, spans`` per row of ``docs``.

    Words are runs of digits, letters and characters beyond ASCII, without regard to case (A-Z only).  A text holds
    an item if ``window`` consecutive words of it occur there, or all its words if it has fewer.  ``items`` are the
    ids of these items as strings, sorted.  ``spans`` are the passages found, by numbers of the first and last word
    and by ``start`` and ``end`` in characters of the original text; ``n_hit`` is the number of words in them.

    A null text has no words, and an item without words is nowhere.  Items may repeat; one without an id is found
    but not named.  Equal rows give equal results.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first_word: bigint, last_word: bigint, start: bigint, end: bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
        F.col(text_col).cast("binary").alias("text"),
    )
    items = benchmark.select(F.col(item_id_col).cast("string").alias("name"), F.col(item_text_col).cast("binary").alias("text"))
    parts = in_parts(items, F.length("text"), part_bytes)
    for part in parts[:-1]:
        rows = staged(_scanned(rows, part, window, rows.schema))
    rows = _scanned(rows, parts[-1], window, rows.drop("text").schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return rows.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans")


def _scanned(rows: DataFrame, part: DataFrame, window: int, schema: StructType) -> DataFrame:
    items = [(r["name"], bytes(r["text"] or b"")) for r in part.collect()]
    return rows.mapInArrow(lambda batches: _scan(batches, items, window, schema.names), schema)
