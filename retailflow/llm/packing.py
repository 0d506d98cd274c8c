"""Pack tokenized documents into sequences of a fixed length, mixed by source.

Documents are dealt to partitions by a hash.  In each partition every source has a queue, and deficit
round-robin fills one sequence after another: each round credits a source with its share of the sequence, and
the source spends its credit on tokens from its queue.  What it cannot spend on a piece worth having stays as
credit for the next sequence.  Credits also pass from partition to partition: what a partition leaves over
follows from the counts of tokens per source before it, so partitions need not wait for each other.

The last tokens of a partition go to sequences of power-of-two lengths, so nothing is padded.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged
from .text_arrays import release_memory

SEQUENCE_TOKENS = 4096
MIN_PIECE = 256
END_TOKEN = 2
CACHED_WORDS = 1_000_000
PARTITION_BYTES = 1 << 28


class WordTokenizer(dict):
    """Token ids (as bytes) by word, for tokenizers that treat words between spaces on their own.

    Words repeat far more often than texts, so most need no tokenizer.  A word of Latin letters with
    punctuation behind it is looked up as both parts, since the tokenizer splits and lower-cases there too.
    """

    _LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
    _PARTS = re.compile(f"([{_LATIN}]+)([!-&(-/:-@\\[-`{{-~]*)")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._lowers = self._ids("Ab, CÉ!") == self._ids("ab") + self._ids(",") + self._ids("cé") + self._ids("!")
        self.by_word = self._ids(" ab cd\nef  gh") == b"".join(map(self._ids, ["ab", "cd", "ef", "gh"])) and self._ids(" ") == b""

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        parts = self._PARTS.fullmatch(word) if self._lowers else None
        if parts and (parts[2] or not word.islower()):
            ids = self[parts[1].lower()] + (self[parts[2]] if parts[2] else b"")
        else:
            ids = self._ids(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit numbers."""
        if not self.by_word:
            return self._ids(text)
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def tokenize(docs: DataFrame, tokenizer: str, end_token: int = END_TOKEN, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, source, tokens, ids`` per row: the text's ids and the end token, two bytes each if they fit."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                ids = [np.append(np.frombuffer(words.encode(t or ""), "<u4"), end_token) for t in part.column("text").to_pylist()]
                packed = [i.astype("<u2" if i.max() < 1 << 16 else "<u4").tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"), pa.array(map(len, ids), pa.int64()), pa.array(packed, pa.binary())],
                    ["doc_id", "source", "tokens", "ids"],
                )
            release_memory()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, source string, tokens bigint, ids binary")


def sequence_sizes(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of the sequences for some tokens: full ones, then one for each power of two in what is left."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def deal(sources: list[str | None], sizes: list[int], shares: dict[str | None, float], credit: dict[str | None, float]) -> Iterator[tuple[int, int, int, int, int]]:
    """Deficit round-robin: pieces as document, start in it, length, sequence and offset there.

    Every token lies in exactly one piece, and sequences are filled from the start without gaps.
    """
    queues: dict[str | None, deque[list[int]]] = {}
    for i, (source, size) in enumerate(zip(sources, sizes)):
        if size:
            queues.setdefault(source, deque()).append([i, 0, size])
    order = deque(sorted(queues, key=lambda s: (s is None, s or "")))
    credit = {s: credit.get(s, 0.0) for s in order}
    for sequence, length in enumerate(sequence_sizes(sum(sizes))):
        offset = 0
        while offset < length:
            room = length - offset
            total = sum(max(shares.get(s, 0.0), 1e-6) for s in order)
            for s in list(order):
                credit[s] += room * max(shares.get(s, 0.0), 1e-6) / total
            # Where nobody has credit for a piece, the source with the most goes first.
            rich = max(order, key=credit.__getitem__)
            for s in list(order):
                queue = queues[s]
                while queue and offset < length:
                    doc, start, left = queue[0]
                    worth = min(left, MIN_PIECE, length - offset)
                    if credit[s] < worth and not (s == rich and offset == length - room):
                        break
                    take = min(left, length - offset, max(int(credit[s]), worth))
                    yield doc, start, take, sequence, offset
                    offset += take
                    credit[s] -= take
                    if take == left:
                        queue.popleft()
                    else:
                        queue[0] = [doc, start + take, left - take]
                if not queue:
                    order.remove(s)
            order.rotate(-1)


def pack_documents(docs: DataFrame, tokenizer: str, partitions: int | None = None, weights: dict[str | None, float] | None = None, **columns) -> DataFrame:
    """Pieces of documents in sequences of up to 4096 tokens.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids`` per piece; ``ids`` are its token ids
    as little-endian unsigned 32-bit numbers.  Every row of ``docs`` is packed whole, repeated ones as often as
    they occur; a null or empty text is just the end token, and rows without a source form one of their own.
    ``weights`` are the target proportions of the sources, by default their shares of all tokens.
    ``partitions`` should let the tokens of a partition fit into a task's memory; by default there are as many as
    the session's shuffle partitions, and more if they would hold over ``PARTITION_BYTES`` of text each.
    """
    if not partitions:
        size = docs.agg(F.sum(F.octet_length(F.col(columns.get("text_col", "text"))))).first()[0] or 0
        partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PARTITION_BYTES))
    dealt = staged(
        tokenize(docs, tokenizer, **columns)
        # Each row has a number of its own, so copies of a document lie in different places.
        .withColumn("place", F.xxhash64("doc_id", F.monotonically_increasing_id()))
        .repartition(partitions, "place")
        .sortWithinPartitions("place", "doc_id")
        .drop("place")
    )
    counts = dealt.groupBy(F.spark_partition_id().alias("part"), "source").agg(F.sum("tokens").alias("n")).collect()
    totals: dict[str | None, int] = {}
    for r in counts:
        totals[r["source"]] = totals.get(r["source"], 0) + r["n"]
    goal = weights or totals
    everything = sum(goal.get(s, 0.0) for s in totals) or 1
    shares = {s: goal.get(s, 0.0) / everything for s in totals}
    credits = _credits(counts, shares)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        table = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([], _TOKENS)])
        doc_id, sizes = table.column("doc_id").to_pylist(), table.column("tokens").to_pylist()
        ids = table.column("ids")
        rows: list[tuple] = []
        for doc, start, length, sequence, offset in deal(table.column("source").to_pylist(), sizes, shares, credits.get(part, {})):
            raw = memoryview(ids[doc].as_buffer())
            width = len(raw) // sizes[doc]
            piece = np.frombuffer(raw, f"<u{width}", length, start * width).astype("<u4").tobytes()
            rows.append((doc_id[doc], start, length, sizes[doc], part << 40 | sequence, offset, piece))
            if len(rows) == 2000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return dealt.mapInArrow(pack, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


_TOKENS = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("tokens", pa.int64()), ("ids", pa.binary())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _credits(counts: list, shares: dict[str | None, float]) -> dict[int, dict[str | None, float]]:
    """What each source is owed when a partition begins: its share of all tokens before, less its own there."""
    by_part: dict[int, dict[str | None, int]] = {}
    for r in counts:
        by_part.setdefault(r["part"], {})[r["source"]] = r["n"]
    owed, before = {s: 0.0 for s in shares}, {}
    for part in sorted(by_part):
        before[part] = dict(owed)
        tokens = sum(by_part[part].values())
        for s in owed:
            owed[s] += shares[s] * tokens - by_part[part].get(s, 0)
    return before
