"""Helpers that several corpus operators share: staged tables, checked broadcasts, group-wise batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.session import checkpoint

#: Words are runs of characters other than these: space and the ASCII controls tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"

BROADCAST_ROWS = 10_000
#: Rows go to Python workers in batches of about this size, so that very long texts don't fill a worker's memory.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no recomputation."""
    conf = df.sparkSession.conf
    before = conf.get(_BATCH_SETTING)
    conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        return checkpoint(df)
    finally:
        conf.set(_BATCH_SETTING, before)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (staged, so counting is cheap) marked for broadcast if it has at most ``max_rows`` rows.

    A larger table is returned as it is and joined by shuffling.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def split_words(text: Column) -> Column:
    """The words of a text as an array, empty for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], min_rows: int = 1) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``keys`` anew, so that no group of equal keys spans two tables.

    A table is passed on once it has ``min_rows`` rows, which saves work per table when groups are small.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        cut = _last_group_start(batch, keys)
        if cut == 0 and held and _same_key(held[-1], batch, keys):
            held.append(batch)
            rows += batch.num_rows
            continue
        if rows + cut >= min_rows and rows + cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, rows = [], 0
            batch = batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _last_group_start(batch: pa.RecordBatch, keys: list[str]) -> int:
    n = batch.num_rows
    changed = np.zeros(n, dtype=bool)
    for k in keys:
        v = batch.column(k).to_numpy(zero_copy_only=False)
        changed[1:] |= v[1:] != v[:-1]
    at = np.flatnonzero(changed)
    return int(at[-1]) if len(at) else 0


def _same_key(a: pa.RecordBatch, b: pa.RecordBatch, keys: list[str]) -> bool:
    return all(a.column(k)[a.num_rows - 1] == b.column(k)[0] for k in keys)


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Row numbers at which a new group of equal keys begins, and the number of rows at the end."""
    n = len(keys[0])
    changed = np.ones(n, dtype=bool)
    if n:
        changed[1:] = False
        for k in keys:
            changed[1:] |= k[1:] != k[:-1]
    return np.append(np.flatnonzero(changed), n)


#: ASCII letters in lower case and digits as they are, other ASCII characters as spaces; other bytes stay.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def plain_text(text: bytes) -> bytes:
    """UTF-8 text with A-Z in lower case and a space for every other ASCII character but digits and a-z.

    Every byte keeps its place.  ``plain_text(t).split()`` gives the words, free of case and punctuation.
    """
    return text.translate(_PLAIN)


def in_parts(df: DataFrame, size: Column, limit: int) -> list[DataFrame]:
    """``df`` split by hash so that the summed ``size`` of each part is about ``limit`` at most, to collect one at a time."""
    parts = -(-(df.agg(F.sum(size)).first()[0] or 0) // limit) or 1
    return [df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part) for part in range(parts)]
