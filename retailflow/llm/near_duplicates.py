"""Find near-duplicate documents with an inverted index over the coordinates of their MinHash signatures.

1. Documents with equal shingle sets are one from the start; one row with their smallest id stands for them.
   Its row number, not the id, names it from here on, as different texts may share an id.
2. Each document is posted under every (coordinate, value) of its signature.  Two documents with a Jaccard
   similarity s agree in a coordinate with probability s, so near duplicates agree in most of them.
3. To agree in ``MIN_MATCHES`` coordinates, two documents must share one of their rarest
   ``COORDINATES - MIN_MATCHES + 1`` values.  Only those are joined; long lists, as of a passage that many
   documents quote, are skipped by every document that has enough rarer values.
4. Within a list, collisions are counted over the whole signatures.  Documents that agree often enough form
   candidate clusters.
5. Within a cluster, links are confirmed on the full shingle sets, and components of confirmed links are the
   groups of near duplicates.

Lists and clusters are handled without emitting their pairs: each document is sent on with the first one that
it reaches.  A list that is too long for a task is cut into blocks, and every pair of blocks is handled by a task
of its own, so no link is lost.  A cluster too large for a task is cut into blocks that share some representatives.
Most members are linked through these; only those still apart from the largest group then meet all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from retailflow.operators.components import connected_components

from .common import group_bounds, staged, whole_groups
from .components import linked_groups
from .text_arrays import mix, shingle_sets, text_chunks

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75  # per cent
COORDINATES = 64
#: At a similarity of 0.75, 48 of 64 coordinates agree on average; fewer than 30 do once in four million pairs.
MIN_MATCHES = 30
LIST_BLOCK = 16_384
CLUSTER_BLOCK = 2_048
CLUSTER_SHINGLES = 1_000_000
#: About so many members of a large cluster are in all of its blocks.
REPRESENTATIVES = 64

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).reshape(2, -1) | np.uint64(1)


def _signatures(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's hash function over each set, 0 for an empty set."""
    out = np.zeros((len(at) - 1, COORDINATES), np.uint64)
    full = np.diff(at) > 0
    if full.any():
        for c in range(COORDINATES):
            values = (hashes ^ _SEEDS[0, c]) * _SEEDS[1, c]
            out[full, c] = np.minimum.reduceat(values, at[:-1][full])
    return out


def _digests(hashes: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Two numbers for each set: sums of independent hashes, which identify it whatever the order of its elements."""
    sums = [np.append(np.uint64(0), np.cumsum(h)) for h in (hashes, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
    return [(s[at[1:]] - s[at[:-1]]).view(np.int64) for s in sums]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: size and digest of its shingle set, its coordinates as 64-bit keys, and a byte of each."""
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            hashes, at = shingle_sets(texts, SHINGLE_WORDS)
            keys = mix(_signatures(hashes, at) + np.arange(COORDINATES, dtype=np.uint64))
            n = len(at) - 1
            lists = pa.ListArray.from_arrays(np.arange(0, n * COORDINATES + 1, COORDINATES, dtype=np.int32), pa.array(keys.ravel().view(np.int64)))
            marks = (keys & np.uint64(255)).astype(np.uint8)
            sketch = pa.FixedSizeBinaryArray.from_buffers(pa.binary(COORDINATES), n, [None, pa.py_buffer(marks.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[texts.first : texts.last], pa.array(np.diff(at)), *map(pa.array, _digests(hashes, at)), lists, sketch.cast(pa.binary())],
                ["doc_id", "n_shingles", "d1", "d2", "keys", "sketch"],
            )


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each document of a list to the first one that it reaches by signatures that agree often enough."""
    for table in whole_groups(batches, ["key", "part"], 4096):
        ids = table.column("node").to_numpy()
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        bounds = group_bounds(table.column("key").to_numpy(), table.column("part").to_numpy())
        links = [np.zeros((2, 0), np.int64)]
        sizes = np.diff(bounds)
        pairs = bounds[:-1][sizes == 2]  # most lists
        near = (sketch[pairs] == sketch[pairs + 1]).sum(1) >= MIN_MATCHES
        links.append(np.stack([ids[pairs[near] + 1], ids[pairs[near]]]))
        for a, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2]):
            own = sketch[a : a + size]
            group = linked_groups(size, lambda i, others: (own[others] == own[i]).sum(1) >= MIN_MATCHES)
            moved = np.flatnonzero(group != np.arange(size))
            links.append(np.stack([ids[a + moved], ids[a + group[moved]]]))
        a, b = np.unique(np.concatenate(links, 1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Group sets by links of a Jaccard similarity of at least ``MIN_SIMILARITY``, from exact intersections."""
    n, sizes = len(sets), np.fromiter(map(len, sets), np.int64, len(sets))
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[shingle] > 1
    column = (np.cumsum(count > 1) - 1)[shingle[shared]]
    row = np.repeat(np.arange(n), sizes)[shared]
    common = np.zeros((n, n), np.float32)
    width = max(1, 4_000_000 // n)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, total, width):
        a, b = np.searchsorted(column, [first, first + width])
        block = np.zeros((n, min(width, total - first)), np.float32)
        block[row[a:b], column[a:b] - first] = 1
        common += block @ block.T
    return linked_groups(
        n, lambda i, others: 100 * common[i, others] >= MIN_SIMILARITY * (sizes[i] + sizes[others] - common[i, others])
    )


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each document of a cluster to the first one that it reaches by confirmed links."""
    for table in whole_groups(batches, ["cluster", "part"]):
        ids = table.column("node").to_numpy()
        sets = []
        for texts in text_chunks(table.column("text")):
            hashes, at = shingle_sets(texts, SHINGLE_WORDS)
            sets.extend(hashes[a:b] for a, b in zip(at[:-1], at[1:]))
        bounds = group_bounds(table.column("cluster").to_numpy(), table.column("part").to_numpy())
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 1:
                group = _similar(sets[a:b])
                moved = np.flatnonzero(group != np.arange(b - a))
                yield pa.RecordBatch.from_arrays([pa.array(ids[a + moved]), pa.array(ids[a + group[moved]])], ["a", "b"])


def _in_blocks(df: DataFrame, blocks, key: str) -> DataFrame:
    """Send each row to all pairs of blocks that hold its own; ``part`` numbers the pairs (0 for a single block)."""
    own = F.pmod(F.xxhash64("node"), "_blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    return (
        df.withColumn("_blocks", F.greatest(F.ceil(blocks), F.lit(1)).cast("long"))
        .withColumns({"_own": own, "_other": other})
        .withColumn("part", F.least("_own", "_other") * F.col("_blocks") + F.greatest("_own", "_other"))
        .drop("_blocks", "_own", "_other")
        .repartition(key, "part")
        .sortWithinPartitions(key, "part", "node")
    )


def _blocks(members: Column, shingles: Column) -> Column:
    """How many blocks so many members with so many shingles need."""
    return F.ceil(F.greatest(members / CLUSTER_BLOCK, shingles / CLUSTER_SHINGLES, F.lit(1))).cast("long")


def _links(members: DataFrame) -> DataFrame:
    """Confirmed links ``a, b`` between members that share a ``part`` of their cluster."""
    return (
        members.select("node", "text", "cluster", F.explode("parts").alias("part"))
        .repartition("cluster", "part")
        .sortWithinPartitions("cluster", "part", "node")
        .mapInArrow(_confirmed, "a bigint, b bigint")
    )


def _groups(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Components of the confirmed links within ``clusters``: ``node, component``.

    ``clusters`` holds ``node, cluster, size`` and the keys ``_doc, _d1, _d2`` under which the texts are found.
    """
    keys = ["_doc", "_d1", "_d2"]
    rows = _with_digests(texts, "doc_id", "text")

    def with_texts(members: DataFrame) -> DataFrame:
        return rows.join(members, keys).dropDuplicates(keys)

    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"), _blocks(F.count("*"), F.sum("size")).alias("blocks"))
    members = clusters.join(sizes, "cluster")
    shared = F.pmod(F.xxhash64("node", F.lit(1)), "n") < F.least(F.lit(REPRESENTATIVES), F.col("n") / F.col("blocks") / 2)
    own = F.pmod(F.xxhash64("node"), "blocks")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    found = connected_components(_links(with_texts(members.withColumn("parts", F.when(shared, every).otherwise(F.array(own))))))

    large = members.filter("blocks > 1").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = large.groupBy("cluster", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    largest = groups.groupBy("cluster").agg(
        F.max(F.struct("n", "component", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size")
    )
    split = staged(
        largest.filter("n > main.n").select(
            "cluster",
            F.col("main.component").alias("main"),
            _blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("apart"),
            _blocks(F.col("main.n"), F.col("main.size")).alias("together"),
        )
    )
    if split.isEmpty():
        return found
    # Blocks of members that are still apart come first; each meets all blocks, and the others meet only these.
    is_apart, total = F.col("component") != F.col("main"), F.col("apart") + F.col("together")
    own = F.when(is_apart, F.pmod(F.xxhash64("node"), "apart")).otherwise(F.col("apart") + F.pmod(F.xxhash64("node"), "together"))
    others = F.sequence(F.lit(0).cast("long"), F.when(is_apart, total).otherwise(F.col("apart")) - 1)
    parts = F.transform(others, lambda other: F.least("own", other) * F.col("total") + F.greatest("own", other))
    rest = large.drop("blocks", "n").join(split, "cluster").withColumns({"own": own, "total": total}).withColumn("parts", parts)
    return connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_links(with_texts(rest))))


def _candidates(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all documents whose signatures agree in ``MIN_MATCHES`` coordinates."""
    posted = sets.select("node", F.explode("keys").alias("key"))
    lists = posted.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    prefix = COORDINATES - MIN_MATCHES + 1
    # Values of a single document come first in the order of rarity and lead nowhere.
    rarest = (
        posted.join(lists, "key")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("lists"))
        .withColumn("posts", F.greatest(F.lit(0), prefix - COORDINATES + F.size("lists")))
        .filter("posts > 0")
        .select("node", F.slice("lists", F.lit(1), F.col("posts")).alias("lists"))
        .join(sets.select("node", "sketch"), "node")
        .select("node", "sketch", F.explode("lists").alias("l"))
        .select("node", "sketch", "l.key", "l.n")
    )
    return _in_blocks(rarest, F.col("n") / LIST_BLOCK, "key").drop("n").mapInArrow(_agreeing, "a bigint, b bigint")


def _with_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_doc``, the id as a number, and the digest ``_d1, _d2`` of each row's shingle set."""
    at, names = docs.columns.index(text_col), [*docs.columns, "_d1", "_d2"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_digests(*shingle_sets(texts, SHINGLE_WORDS)) for texts in text_chunks(batch.column(at))]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, np.concatenate(found, 1))], names)

    schema = StructType([*docs.schema.fields, StructField("_d1", LongType()), StructField("_d2", LongType())])
    rows = docs.mapInArrow(add, schema).withColumn("_doc", F.col(id_col).cast("long"))
    return rows.withColumn("_d1", _own_digest("_doc", "_d1", "_d2"))


def _own_digest(doc_id: str, d1: str, d2: str) -> Column:
    """The first number of a digest; a text without words equals only those with its own id."""
    return F.when((F.col(d1) == 0) & (F.col(d2) == 0), F.col(doc_id)).otherwise(F.col(d1))


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``near_duplicates`` with the digest ``d1, d2`` of each row's shingle set."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = staged(
        texts.mapInArrow(_describe, "doc_id bigint, n_shingles bigint, d1 bigint, d2 bigint, keys array<bigint>, sketch binary")
        .withColumns({"d1": _own_digest("doc_id", "d1", "d2"), "row": F.monotonically_increasing_id()})
    )
    equal = staged(
        described.filter("doc_id is not null")
        .groupBy("d1", "d2")
        .agg(F.min(F.struct("doc_id", "row")).alias("head"), F.max("n_shingles").alias("size"))
        .select("d1", "d2", F.col("head.row").alias("node"), F.col("head.doc_id").alias("first"), "size")
    )
    sets = described.filter("n_shingles > 0").withColumnRenamed("row", "node").join(equal.select("node"), "node", "left_semi")

    clusters = connected_components(_candidates(sets)).withColumnRenamed("component", "cluster")
    members = clusters.join(equal, "node").select("node", "cluster", "size", F.col("first").alias("_doc"), F.col("d1").alias("_d1"), F.col("d2").alias("_d2"))
    components = _groups(texts, staged(members))
    heads = components.join(equal, "node").groupBy("component").agg(F.min(F.struct("first", "node")).alias("head"))
    named = equal.join(components.join(heads, "component").select("node", "head"), "node", "left").select(
        "d1", "d2", F.coalesce("head", F.struct("first", "node")).alias("head")
    )
    found = described.drop("keys", "sketch").join(named, ["d1", "d2"], "left")
    has_id = F.col("doc_id").isNotNull()
    return found.select(
        "doc_id", "n_shingles", F.when(has_id, F.col("head.first")).alias("component_id"), (~has_id | (F.col("row") == F.col("head.node"))).alias("kept"), "d1", "d2"
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near duplicates: ``doc_id, n_shingles, component_id, kept`` per row of ``docs``.

    Documents are linked if their sets of five-word shingles (A-Z in lower case) have a Jaccard similarity of at
    least 0.75; ``component_id`` is the smallest id that a document reaches by links, and ``kept`` marks one row
    with that id.  A text of one to four words is one shingle; a null text or one without words is linked only
    with those of the same id.  A row without an id is kept and belongs to no component.  Rows that share an id
    are judged each by its own text.
    """
    return _grouped(docs, id_col, text_col).drop("d1", "d2")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates; rows without an id stay."""
    keys = ["_doc", "_d1", "_d2"]
    found = _grouped(docs, id_col, text_col).filter("doc_id is not null")
    fates = found.groupBy(*[F.col(a).alias(b) for a, b in zip(("doc_id", "d1", "d2"), keys)]).agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    fates = staged(fates.filter("not kept or n > 1"))
    rows, repeated = _with_digests(docs, id_col, text_col), fates.filter("kept").select(keys)
    rest = rows.join(fates, keys, "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return rest
    return rest.union(rows.join(repeated, keys, "left_semi").dropDuplicates(keys).select(docs.columns))
