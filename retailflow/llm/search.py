"""Find the documents that match each of many queries best, by a dual-tree search.

Queries and documents are vectors over the terms of the queries: a query holds the weights of its terms, a
document how strongly it stands for each.  A score is the product of two such vectors.  Both sides get a
hierarchy in which every node holds the maxima of its members' coordinates, so the product of two nodes bounds
the scores of all pairs below them.  Where it falls short of the weakest score that any query of the node needs to
enter its best k, the whole batch of pairs is passed over.  The result is exact.

Each task searches its own documents and returns the best k of each query; these are ranked together at the end.
Nothing but these and the counts of terms is shuffled.  All numbers are integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import in_parts, plain_text

TOP = 20
FAN = 8
#: Queries are searched for in parts of about this many bytes; one counts as a thousand bytes at least.
PART_BYTES = 256_000
#: Coordinates of the documents that are searched together.
BLOCK_CELLS = 2_000_000
_SCALE = 1_000_000_000


def _count(batches: Iterator[pa.RecordBatch], vocabulary: set[bytes]) -> Iterator[pa.RecordBatch]:
    """Per term of the vocabulary its number of documents; a null term has those with any term, and all their terms."""
    holders: Counter[bytes] = Counter()
    documents = terms = 0
    for batch in batches:
        for text in batch.column("text"):
            words = plain_text(text.as_py() or b"").split()
            documents += bool(words)
            terms += len(words)
            holders.update(vocabulary.intersection(words))
    rows = [(None, documents, terms), *((t, n, 0) for t, n in holders.items())]
    types = [pa.binary(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["term", "documents", "terms"])


def hierarchy(rows: np.ndarray) -> list[np.ndarray]:
    """Levels of a tree over ``rows`` from the root down to them; each node has the maxima of up to ``FAN`` others."""
    levels = [rows]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), FAN)))
    return levels


def best_pairs(queries: list[np.ndarray], documents: list[np.ndarray], needed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, document and score of all pairs that reach the score ``needed`` by their query, from two hierarchies."""
    needs = [needed]
    while len(needs) < len(queries):
        needs.insert(0, np.minimum.reduceat(needs[0], np.arange(0, len(needs[0]), FAN)))
    alive = np.ones((1, 1), bool)
    for step in range(max(len(queries), len(documents))):
        q, d = min(step, len(queries) - 1), min(step, len(documents) - 1)
        if step:
            # Nodes whose parents were passed over are not looked at.
            alive = alive[np.arange(len(queries[q])) // (FAN if q == step else 1)]
            alive = alive[:, np.arange(len(documents[d])) // (FAN if d == step else 1)]
        rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        bound = queries[q][rows] @ documents[d][columns].T
        alive[np.ix_(rows, columns)] &= bound >= needs[q][rows][:, None]
    a, b = np.nonzero(alive[np.ix_(rows, columns)])
    return rows[a], columns[b], bound[a, b].astype(np.int64)


class _Best:
    """The best ``k`` documents of each query so far, equal scores by id."""

    def __init__(self, queries: int, k: int):
        self.k, self.found = k, np.zeros((3, 0), np.int64)
        self.needed = np.ones(queries, np.int64)

    def add(self, query: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        found = np.concatenate([self.found, np.stack([query, doc_id, score])], 1)
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        first = np.searchsorted(found[0], found[0])
        place = np.arange(found.shape[1]) - first
        last = place == self.k - 1
        self.needed[found[0][last]] = found[2][last]
        self.found = found[:, place < self.k]


def _search(batches: Iterator[pa.RecordBatch], terms: dict[bytes, int], asked: list[dict[bytes, int]], documents: int, length: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each query, given as weights of its terms."""
    n_terms = len(terms)
    weights = np.zeros((len(asked), n_terms), np.int64)
    for row, query in zip(weights, asked):
        row[[terms[t] for t in query]] = list(query.values())
    # Below 2**53, floating-point products and sums of integers are exact, and much faster.
    kind = np.float64 if int(weights.max(0).sum()) * (_SCALE // 1000) < 1 << 53 else np.int64
    order = np.argsort(weights.argmax(1), kind="stable")  # queries with the same strongest term side by side
    queries = hierarchy(weights[order].astype(kind))
    strength = weights.max(0)
    best = _Best(len(weights), k)
    block = max(FAN, BLOCK_CELLS // (n_terms + 1))
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for a in range(0, len(ids), block):
            texts = batch.column("text").slice(a, block)
            sizes, counts = np.zeros(len(texts), np.int64), np.zeros((len(texts), n_terms), np.int64)
            for i, text in enumerate(texts):
                words = plain_text(text.as_py() or b"").split()
                sizes[i] = len(words)
                counts[i] = np.bincount(np.fromiter(map(terms.get, words, repeat(n_terms)), np.int64, len(words)), minlength=n_terms + 1)[:-1]
            doc, term = np.nonzero(counts)
            times = counts[doc, term]
            measure = 75 + 25 * sizes * documents // length
            vectors = np.zeros(counts.shape, np.int64)
            vectors[doc, term] = _SCALE * times // (1000 * times + 12 * measure[doc])
            near = np.argsort((vectors * strength).argmax(1), kind="stable")
            query, found, score = best_pairs(queries, hierarchy(vectors[near].astype(kind)), best.needed[order])
            best.add(order[query], ids[a : a + block][near[found]], score)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.found], ["query", "doc_id", "score"])


def _search_part(texts: DataFrame, part: DataFrame, k: int) -> DataFrame | None:
    """The best documents of some queries; none if no document holds a term."""
    rows = part.collect()
    asked = [Counter(plain_text(bytes(r["text"] or b"")).split()) for r in rows]
    terms = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
    if not terms:
        return None
    counted = texts.mapInArrow(lambda batches: _count(batches, set(terms)), "term binary, documents bigint, terms bigint")
    found = {r["term"] and bytes(r["term"]): r for r in counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()}
    if None not in found or not found[None]["terms"]:
        return None
    documents, length = found[None]["documents"], found[None]["terms"]
    for query in asked:
        for term, times in query.items():
            holders = found[term]["documents"] if term in found else 0
            query[term] = times * math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    names = F.array(*[F.lit(r["name"]) for r in rows])
    best = texts.filter("doc_id is not null").mapInArrow(
        lambda batches: _search(batches, terms, asked, documents, length, k), "query bigint, doc_id bigint, score bigint"
    )
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
    return ranked.filter(F.col("rank") <= k).select(F.element_at(names, (F.col("query") + 1).cast("int")).alias("item_id"), "rank", "doc_id", "score")


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = TOP,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id, rank, doc_id, score``, the best one at rank 1.

    Terms are runs of digits, letters and characters beyond ASCII, without regard to case (A-Z only).  Rare terms
    weigh more, repeats in a document count less and less, and long documents are held back.  Equal scores go by
    ascending id, and documents that share no term with a query are not listed.

    Texts may be null.  Every row of ``queries`` is searched for, also if its id repeats or is null.  Documents
    without an id count in the weights of terms but are not listed; repeated rows are listed each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("name"), F.col(query_text_col).cast("binary").alias("text"))
    size = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1000))
    results = [_search_part(texts, part, k) for part in in_parts(asked, size, part_bytes)]
    results = [r for r in results if r is not None]
    if not results:
        return asked.select(F.col("name").alias("item_id"), *[F.lit(0).cast(t).alias(c) for c, t in (("rank", "int"), ("doc_id", "long"), ("score", "long"))]).limit(0)
    return reduce(DataFrame.union, results)
