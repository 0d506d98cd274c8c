"""Fingerprint documents so that two versions tell which paragraphs differ, without their texts.

A fingerprint is an invertible Bloom lookup table.  Each paragraph's digest is added to three cells, which keep a
count, the exclusive or of the digests, and that of a check of them.  Subtracting one table from another
cancels the paragraphs that both have.  A cell left with a single digest gives it away; taking that digest out
of its other cells uncovers more.  If the differences are too many for the table to be emptied, both texts are
tabled again with twice the cells.

Paragraphs here are lines, cut further behind the ends of sentences, so texts of few lines compare well too.  Long
pieces without such ends, like lists of words, are cut behind words that a hash picks, wherever these occur.
Whole batches of texts are handled at once with numpy.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from .text_arrays import mix

CELLS = 24
_PARAGRAPH = re.compile(r"[^\n.!?。！？]*[\n.!?。！？]*")
LONG_PIECE = 250
_U = np.uint64


def _cut(piece: str) -> Iterator[str]:
    """A long piece in parts of eight words on average."""
    part: list[str] = []
    for word in piece.split():
        part.append(word)
        if xxhash.xxh3_64_intdigest(word) % 8 == 0:
            yield " ".join(part)
            part = []
    yield " ".join(part)


def _pieces(text: str) -> Iterator[str]:
    for piece in _PARAGRAPH.findall(text):
        if len(piece) > LONG_PIECE:
            yield from _cut(piece)
        else:
            yield piece.strip()


def paragraph_digests(text: str | None) -> np.ndarray:
    """Digests of the paragraphs of a text; the n-th copy of a paragraph counts as one of its own."""
    seen: dict[str, int] = {}
    digests, copies = [], []
    for piece in _pieces(text or ""):
        if piece:
            seen[piece] = copy = seen.get(piece, 0) + 1
            digests.append(xxhash.xxh3_64_intdigest(piece))
            copies.append(copy)
    return mix(np.array(digests, _U) ^ mix(np.array(copies, _U)))


class Sketches:
    """One table for each of several sets of digests, all with the same number of cells (a multiple of 3)."""

    def __init__(self, sets: Sequence[np.ndarray], cells: int = CELLS):
        self.cells = cells
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        n = len(sets) * cells
        self.count, self.digests, self.checks = np.zeros(n, np.int32), np.zeros(n, _U), np.zeros(n, _U)
        if len(sets):
            self.add(np.repeat(np.arange(len(sets)), self.sizes), np.concatenate(sets), 1)

    def _places(self, table: np.ndarray, digest: np.ndarray) -> Iterator[np.ndarray]:
        third = self.cells // 3
        for i in range(3):
            yield table * self.cells + i * third + (mix(digest + _U(i + 1)) % _U(third)).astype(np.int64)

    def add(self, table: np.ndarray, digest: np.ndarray, times: np.ndarray | int) -> None:
        check = mix(digest ^ _U(0xA0761D6478BD642F))
        for at in self._places(table, digest):
            np.add.at(self.count, at, times)
            np.bitwise_xor.at(self.digests, at, digest)
            np.bitwise_xor.at(self.checks, at, check)

    def __sub__(self, other: Sketches) -> Sketches:
        left = Sketches([], self.cells)
        left.sizes = self.sizes
        left.count, left.digests, left.checks = self.count - other.count, self.digests ^ other.digests, self.checks ^ other.checks
        return left

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Empty the tables: table numbers, digests and signs (1: only in the first) found, and which tables failed."""
        found = [(np.zeros(0, np.int64), np.zeros(0, _U), np.zeros(0, np.int32))]
        while True:
            single = np.flatnonzero((np.abs(self.count) == 1) & (self.checks == mix(self.digests ^ _U(0xA0761D6478BD642F))))
            if not len(single):
                break
            table, digest = single // self.cells, self.digests[single]
            _, first = np.unique(np.stack([table.astype(_U), digest]), axis=1, return_index=True)
            table, digest, sign = table[first], digest[first], self.count[single][first]
            self.add(table, digest, -sign)
            found.append((table, digest, sign))
        left = ((self.count != 0) | (self.digests != 0)).reshape(-1, self.cells).any(1)
        return *(np.concatenate(x) for x in zip(*found)), left

    def texts(self) -> list[str]:
        """The tables as strings."""
        fields = np.dtype([("count", "<i2"), ("digest", "<u8"), ("check", "<u4")])
        table = np.zeros(len(self.count), fields)
        table["count"], table["digest"], table["check"] = self.count, self.digests, self.checks & _U(0xFFFFFFFF)
        rows = table.reshape(-1, self.cells)
        return [base64.b64encode(r.tobytes()).decode() for r in rows]


def differences(a: Sequence[np.ndarray], b: Sequence[np.ndarray], cells: int = CELLS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of sets, the digests only in the first and only in the second, from their tables."""
    out: list = [None] * len(a)
    todo = np.arange(len(a))
    while len(todo):
        table, digest, sign, failed = (Sketches([a[i] for i in todo], cells) - Sketches([b[i] for i in todo], cells)).peel()
        order = np.argsort(table, kind="stable")
        table, digest, sign = table[order], digest[order], sign[order]
        at = np.searchsorted(table, np.arange(len(todo) + 1))
        for k in np.flatnonzero(~failed):
            d, s = digest[at[k] : at[k + 1]], sign[at[k] : at[k + 1]]
            out[todo[k]] = d[s > 0], d[s < 0]
        todo, cells = todo[failed], 2 * cells
    return out


def likeness(a: Sequence[np.ndarray], b: Sequence[np.ndarray]) -> np.ndarray:
    """Share of paragraphs that two texts have in common among all of theirs; 1 for two texts without any."""
    size = np.array([[len(x), len(y)] for x, y in zip(a, b)], float).reshape(-1, 2).sum(1)
    differ = np.array([len(x) + len(y) for x, y in differences(a, b)], float)
    union = (size + differ) / 2
    return np.where(union > 0, (union - differ) / np.maximum(union, 1), 1.0)


def compare_batches(batches: Iterator[pa.RecordBatch], text_col: str, others: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """What ``compare_versions`` does, for Arrow batches within a task."""
    texts = [text_col, *others.values()]
    for batch in batches:
        kept = [n for n in batch.schema.names if n not in texts]
        for a in range(0, batch.num_rows, 200):
            part = batch.slice(a, 200)
            own, *rest = ([paragraph_digests(t) for t in part.column(c).to_pylist()] for c in texts)
            columns = {n: part.column(n) for n in kept} | {"fingerprint": pa.array(Sketches(own).texts())}
            for name, other in zip(others, rest):
                columns[f"{name}_fingerprint"] = pa.array(Sketches(other).texts())
                columns[f"near_{name}"] = pa.array(likeness(own, other))
            yield pa.RecordBatch.from_pydict(columns)


def compared_schema(kept: str, others: dict[str, str]) -> str:
    """The columns of ``compare_batches``, after the DDL of those that are not texts."""
    return ", ".join([kept, "fingerprint string", *(f"{n}_fingerprint string, near_{n} double" for n in others)])


def compare_versions(df: DataFrame, text_col: str, others: dict[str, str]) -> DataFrame:
    """Compare a text in each row with other texts there.

    ``others`` maps names to text columns.  Replaces all these text columns: adds ``fingerprint`` of the first
    text and, for every other one, ``<name>_fingerprint`` and ``near_<name>``, the share of paragraphs that both
    have.  Equal texts have equal fingerprints.  A null text is an empty one.
    """
    texts = {text_col, *others.values()}
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in texts)
    return df.mapInArrow(lambda batches: compare_batches(batches, text_col, others), compared_schema(kept, others))
