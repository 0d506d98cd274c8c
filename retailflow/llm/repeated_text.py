"""Remove long passages that occur more than once in a corpus, found by sorting suffixes.

Sorting the suffixes of a whole corpus would move every byte of it hundreds of times.  So each window of
``LENGTH`` bytes is first named by its anchor, the 64-byte piece in it with the smallest hash.  Equal windows
have equal anchors at equal places, so only the surroundings of anchors that occur twice matter, and of those
only one for each distinct text:

1. Consecutive windows with the same anchor form a run.  Runs whose whole text occurs twice are settled.
2. Where an anchor has different surroundings, these are gathered, and the suffixes in them are sorted.  A
   merge sort compares two suffixes by their common extension, which binary search finds from hashes of
   prefixes in eight steps.  Neighbours that agree in ``LENGTH`` bytes are compared byte by byte.
   An anchor in a phrase that very many documents put into other text has too many surroundings for one task.
   Each of their windows is sent by a digest of its own instead, so only equal windows meet.
3. The windows found are joined to their documents and cut out of them.

Anchors, not texts, meet in the first shuffle.  Repeats within a chunk of documents are settled before it, so
a passage that very many documents share sends one row per chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import group_bounds, staged, whole_groups
from .text_arrays import SpanHashes, mix, text_chunks

LENGTH = 200
ANCHOR = 64
_POSITION_BITS = 24

SETTLED, ASKED, EVIDENCE = 0, 1, 2
#: Added to the state of runs whose anchor has more than ``CROWD`` different surroundings.
CROWDED = 4
CROWD = 1_000


def _pack(start, anchor, last):
    """A run in one number: its first window in the document, then the distances to the anchor and last window."""
    return start << 16 | (anchor - start) << 8 | (last - start)


def _unpack(place):
    return place >> 16, (place >> 8) & 255, place & 255


def _runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: text number, packed place, hash of the anchor and of the whole run."""
    n = len(data)
    hashes = SpanHashes(data)
    pieces = mix(hashes.windows(ANCHOR))
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    low = np.uint64((1 << max(_POSITION_BITS, n.bit_length())) - 1)
    least = (pieces & ~low) | np.arange(len(pieces), dtype=np.uint64)
    span, width = 1, LENGTH - ANCHOR + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    anchor = (least & low).astype(np.int64)
    inside = np.zeros(n + 1, np.int32)  # windows that do not cross the end of their text
    np.add.at(inside, bounds[:-1], 1)
    np.add.at(inside, np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1]), -1)
    inside = np.cumsum(inside)[: len(anchor)] > 0
    edge = np.ones(len(anchor) + 1, bool)
    edge[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    at = np.flatnonzero(edge)
    start, last = at[:-1], at[1:] - 1
    kept = inside[start]
    start, last = start[kept], last[kept]
    text = np.searchsorted(bounds, start, side="right") - 1
    place = _pack(start - bounds[text], anchor[start] - bounds[text], last - bounds[text])
    return text, place, pieces[anchor[start]], mix(hashes(start, last + LENGTH) + (last - start).astype(np.uint64))


_RUN = "anchor bigint, run bigint, doc_id bigint, place bigint, state int"


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for texts in text_chunks(batch.column("text")):
            text, place, anchor, run = _runs(texts.data, texts.bounds)
            doc = ids[texts.first + text]
            _, first, back, count = np.unique(run, return_index=True, return_inverse=True, return_counts=True)
            state = np.where(count[back] > 1, SETTLED, ASKED)
            state[first[count > 1]] = EVIDENCE
            # Settled runs need no partner; a key of their own spreads them evenly.
            anchor = np.where(state == SETTLED, mix(doc.view(np.uint64) ^ mix(place.view(np.uint64))), anchor)
            columns = [anchor.view(np.int64), run.view(np.int64), doc, place, state.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "run", "doc_id", "place", "state"])


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle runs that occur twice; of anchors with different runs, pass on one of each."""
    for table in whole_groups(batches, ["anchor"], 65_536):
        anchor, run, doc, place, state = (table.column(i).to_numpy() for i in range(5))
        runs, groups = group_bounds(anchor, run), group_bounds(anchor)
        first, count = runs[:-1], np.diff(runs)
        known = np.add.reduceat((state != ASKED).astype(np.int64), first) > 0 if len(first) else first > 0
        twice = (count > 1) | known
        group = np.searchsorted(groups, first, side="right") - 1
        kinds = np.bincount(group, minlength=len(groups) - 1)
        undecided = np.bincount(group, ~twice, minlength=len(groups) - 1) > 0
        settled = np.repeat(twice, count)
        sent = (kinds[group] > 1) & undecided[group]
        picked = first[sent]
        columns = [
            np.concatenate([anchor[settled], anchor[picked]]),
            np.concatenate([doc[settled], doc[picked]]),
            np.concatenate([place[settled], place[picked]]),
            np.concatenate(
                [np.full(settled.sum(), SETTLED), np.where(twice[sent], EVIDENCE, ASKED) + CROWDED * (kinds[group[sent]] > CROWD)]
            ).astype(np.int32),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "doc_id", "place", "state"])


_AROUND = ["anchor", "doc_id", "place", "state", "around"]


def _spread(data: np.ndarray, begin: np.ndarray, doc: np.ndarray, place: np.ndarray, state: np.ndarray) -> pa.RecordBatch:
    """Each window of crowded runs under a digest of its own, half of it as ``anchor`` and half as ``around``.

    Windows that occur twice in ``data`` are settled, and one of them is sent as evidence for other places.
    """
    start, _, last = _unpack(place)
    run = np.repeat(np.arange(len(place)), last + 1)
    step = np.arange(len(run)) - np.repeat(np.cumsum(last + 1) - last - 1, last + 1)
    raw, at = data.tobytes(), start[run] + step
    digest = b"".join(hashlib.blake2b(raw[a : a + LENGTH], digest_size=16).digest() for a in (begin[run] + at).tolist())
    digest = np.frombuffer(digest, np.int64).reshape(-1, 2)
    _, first, back, count = np.unique(digest, axis=0, return_index=True, return_inverse=True, return_counts=True)
    settled = np.flatnonzero((count[back.ravel()] > 1) & (state[run] == ASKED + CROWDED))
    picked = np.concatenate([settled, first])
    doc, place = doc[run][picked], _pack(at, at, at)[picked]
    key, states = digest[picked, 0], np.where(count > 1, EVIDENCE + CROWDED, state[run][first])
    key[: len(settled)] = mix(doc.view(np.uint64) ^ mix(place.view(np.uint64))).view(np.int64)[: len(settled)]
    states = np.concatenate([np.full(len(settled), SETTLED + CROWDED), states]).astype(np.int32)
    rest = pa.Array.from_buffers(pa.binary(8), len(picked), [None, pa.py_buffer(digest[picked, 1].tobytes())]).cast(pa.binary())
    return pa.RecordBatch.from_arrays([*map(pa.array, (key, doc, place, states)), rest], _AROUND)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all windows of each run asked for, or digests of the windows if its anchor is crowded."""
    for batch in batches:
        asked = batch.column("asked")
        at = asked.offsets.to_numpy() - asked.offsets[0].as_py()
        anchor, place, state = (asked.flatten().field(i).to_numpy() for i in range(3))
        for texts in text_chunks(batch.column("text")):
            a, b = at[texts.first], at[texts.last]
            row = np.repeat(np.arange(texts.last - texts.first), np.diff(at[texts.first : texts.last + 1]))
            doc = batch.column("doc_id").to_numpy()[texts.first : texts.last][row]
            crowded = state[a:b] >= CROWDED
            if crowded.any():
                yield _spread(texts.data, texts.bounds[row][crowded], doc[crowded], place[a:b][crowded], state[a:b][crowded])
            own = np.flatnonzero(~crowded)
            row, doc, runs = row[own], doc[own], own + a
            start, _, last = _unpack(place[runs])
            size = last + LENGTH
            offset = np.append(0, np.cumsum(size))
            source = np.repeat(texts.bounds[row] + start - offset[:-1], size) + np.arange(offset[-1])
            around = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(offset.astype(np.int32)), pa.py_buffer(texts.data[source])])
            yield pa.RecordBatch.from_arrays([*map(pa.array, (anchor[runs], doc, place[runs], state[runs])), around], _AROUND)


class Suffixes:
    """Suffixes of some bytes, compared by hashes of their prefixes up to ``LENGTH`` bytes."""

    def __init__(self, data: np.ndarray):
        self.data, self.hashes = data, SpanHashes(data)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes x and y, ``LENGTH`` at most, by binary search."""
        low, high = np.zeros(len(x), np.int64), np.full(len(x), LENGTH)
        for _ in range(LENGTH.bit_length()):
            middle = (low + high + 1) // 2
            same = self.hashes(x, x + middle) == self.hashes(y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, x: np.ndarray, y: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix x sorts before y."""
        shared = self.common(x, y)
        whole = shared >= LENGTH
        shared[whole] = 0
        return np.where(whole, or_equal, self.data[x + shared] < self.data[y + shared])

    def sort(self, at: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """Merge sort the suffixes ``at`` within each segment (``segment`` has to be sorted)."""
        bounds = group_bounds(segment)
        first = np.repeat(bounds[:-1], np.diff(bounds))
        end = np.repeat(bounds[1:], np.diff(bounds))
        rank = np.arange(len(at)) - first
        longest, width = int(np.diff(bounds).max(initial=0)), 1
        while width < longest:
            # Each suffix moves by the number of suffixes of the neighbouring run that sort before it.
            own = rank // width
            right = (own & 1) == 1
            low = np.minimum(first + (own ^ 1) * width, end)
            high, start = np.minimum(low + width, end), low
            busy = np.flatnonzero(low < high)
            low, high = low.copy(), high.copy()
            while len(busy):
                middle = (low[busy] + high[busy]) // 2
                up = self.before(at[middle], at[busy], right[busy])
                low[busy] = np.where(up, middle + 1, low[busy])
                high[busy] = np.where(up, high[busy], middle)
                busy = busy[low[busy] < high[busy]]
            place = first + (own & ~1) * width + rank % width + (low - start)
            moved = np.empty_like(at)
            moved[place] = at
            at, width = moved, 2 * width
        return at

    def repeated(self, at: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """Those of the suffixes ``at`` whose first ``LENGTH`` bytes another one of the same segment has too."""
        at = self.sort(at, segment)
        pair = np.flatnonzero(segment[1:] == segment[:-1])
        pair = pair[self.common(at[pair], at[pair + 1]) >= LENGTH]
        every = np.arange(LENGTH)
        same = np.ones(len(pair), bool)
        for a in range(0, len(pair), 10_000):
            p = pair[a : a + 10_000]
            same[a : a + 10_000] = (self.data[at[p][:, None] + every] == self.data[at[p + 1][:, None] + every]).all(1)
        if not same.all():
            return self._repeated_bytes(at, segment)
        return np.unique(np.concatenate([at[pair], at[pair + 1]]))

    def _repeated_bytes(self, at: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """The same without hashes, for data in which different texts have equal ones."""
        seen: dict[tuple[int, bytes], list[int]] = {}
        for s, a in zip(segment.tolist(), at.tolist()):
            seen.setdefault((s, self.data[a : a + LENGTH].tobytes()), []).append(a)
        return np.array(sorted(a for same in seen.values() if len(same) > 1 for a in same), np.int64)


def _met(table: pa.Table) -> pa.RecordBatch:
    """Windows of crowded runs whose digest occurs twice."""
    anchor, doc, place, state = (table.column(i).to_numpy() for i in range(4))
    rest = np.frombuffer(b"".join(table.column("around").to_pylist()), np.int64)
    _, back, count = np.unique(np.stack([anchor, rest], 1), axis=0, return_inverse=True, return_counts=True)
    found = (state == SETTLED + CROWDED) | ((state == ASKED + CROWDED) & (count[back.ravel()] > 1))
    return pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array(place[found])], ["doc_id", "place"])


def _sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of the runs asked for that another run of the same anchor has too, as packed runs."""
    for table in whole_groups(batches, ["anchor"], 4096):
        crowded = table.column("state").to_numpy() >= CROWDED
        if crowded.any():
            yield _met(table.filter(pa.array(crowded)))
            table = table.filter(pa.array(~crowded))
            if not table.num_rows:
                continue
        anchor, doc, place, state = (table.column(i).to_numpy() for i in range(4))
        around = table.column("around").combine_chunks()
        around = around.cast(pa.large_binary())
        bounds = np.frombuffer(around.buffers()[1], np.int64, len(around) + 1, around.offset * 8)
        data = np.frombuffer(around.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        start, to_anchor, last = _unpack(place)
        # Windows can only be equal at the same distance from their anchor.
        windows = last + 1
        row = np.repeat(np.arange(len(place)), windows)
        at = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows) + bounds[row]
        group = np.searchsorted(group_bounds(anchor), np.arange(len(anchor)), side="right")
        segment = group[row] << 9 | (to_anchor[row] - (at - bounds[row]) + 256)
        order = np.argsort(segment, kind="stable")
        at, segment = at[order], segment[order]
        sizes = np.diff(group_bounds(segment))
        several = np.repeat(sizes > 1, sizes)
        found = Suffixes(data).repeated(at[several], segment[several])
        row = np.searchsorted(bounds, found, side="right") - 1
        asked = state[row] == ASKED
        found, row = found[asked], row[asked]
        edge = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(row) != 0)))
        ends = np.append(edge[1:], len(found)) - 1 if len(found) else edge[:0]
        edge = edge[: len(ends)]
        row = row[edge]
        first = start[row] + found[edge] - bounds[row]
        columns = [doc[row], _pack(first, first, first + found[ends] - found[edge])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "place"])


def _settled_and_asked(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Runs known to occur twice, and the surroundings, by ``anchor``, that still have to be compared."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    matched = staged(
        texts.filter(F.octet_length("text") >= LENGTH)
        .mapInArrow(_anchored, _RUN)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "run")
        .mapInArrow(_matched, "anchor bigint, doc_id bigint, place bigint, state int")
    )
    asked = matched.filter(F.col("state") != SETTLED).groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place", "state")).alias("asked"))
    around = texts.join(asked, "doc_id").mapInArrow(_surroundings, "anchor bigint, doc_id bigint, place bigint, state int, around binary")
    return matched.filter(F.col("state") == SETTLED).select("doc_id", "place"), around


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where documents hold ``LENGTH``-byte strings that also start elsewhere, in packed runs: ``doc_id, place``."""
    settled, around = _settled_and_asked(docs, id_col, text_col)
    return settled.union(around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_out, "doc_id bigint, place bigint"))


def removed_spans(places: np.ndarray) -> np.ndarray:
    """Maximal runs of bytes that the windows of packed runs cover, as rows of start and end."""
    start, _, last = _unpack(np.sort(places))
    end = np.maximum.accumulate(start + last + LENGTH) if len(start) else start
    new = np.append(True, start[1:] > end[:-1])[: len(start)]
    return np.stack([start[new], end[np.append(new[1:], True)[: len(start)]]], 1)


def _with_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_places``, where each row's text holds repeats, as last column."""
    own = F.col(id_col).cast("long")
    unclear = docs.groupBy(own.alias("id")).agg(F.count("*").alias("n")).filter("n > 1 or id is null")
    if not unclear.isEmpty():
        # Ids that are shared or missing don't tell rows apart.  Rows that are equal hold the same repeats.
        own = F.xxhash64(id_col, text_col)
    rows = docs.withColumn("_row", own)
    places = repeated_windows(rows, "_row", text_col).groupBy(F.col("doc_id").alias("_row")).agg(F.collect_list("place").alias("_places"))
    return rows.join(places, "_row", "left").select(*[rows[c] for c in docs.columns], "_places")


def _each_text(batch: pa.RecordBatch, text: pa.Array, places: pa.Array) -> Iterator[tuple[bytes, np.ndarray, bytes]]:
    for t, p in zip(text.cast(pa.large_binary()), places):
        raw = t.as_py() or b""
        spans = removed_spans(np.array(p.as_py() or [], np.int64))
        edges = [0, *spans.ravel().tolist(), len(raw)]
        yield raw, spans, b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What removing repeats does to each row: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    Texts are UTF-8 bytes.  Every byte is removed that lies in a string of 200 bytes which also starts anywhere
    else, in the same text or another.  A null text is empty.  Rows may share an id or have none; each is judged by
    its own text.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(raw), int((s[:, 1] - s[:, 0]).sum()), len(s), hashlib.sha256(rest).hexdigest())
                for raw, s, rest in _each_text(batch, batch.column("text"), batch.column("_places"))
            ]
            columns = list(zip(*rows)) if rows else [[]] * 4
            types = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _with_repeats(texts, "doc_id", "text").mapInArrow(
        report, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; a character cut in two goes as a whole.

    Other columns stay as they are; a null text stays null.
    """
    schema = docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = schema.names.index(text_col)
        for batch in batches:
            texts, places = batch.column(at), batch.column(batch.num_columns - 1)
            rest = [r.decode("utf-8", "ignore") if t.is_valid else None for t, (_, _, r) in zip(texts, _each_text(batch, texts, places))]
            columns = batch.columns[:-1]
            columns[at] = pa.array(rest, texts.type)
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return _with_repeats(docs, id_col, text_col).mapInArrow(cut, schema)
