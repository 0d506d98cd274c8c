"""Score texts for toxicity with a factorization machine over hashed terms.

A linear model adds up the weights of single words.  A factorization machine also gives every term a short
vector and adds the products of these vectors for all pairs of terms in a text, so it can learn that an insult
next to the mention of a group weighs more than both alone.

The model is fitted on a bounded sample of labelled documents (``max_examples``); its size does not depend on
the corpus, and every executor scores its own documents with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import text_chunks, word_hashes

HASH_BITS = 20
FACTORS = 8
MAX_EXAMPLES = 20_000
MIN_DOCUMENTS = 3
MIN_EVIDENCE = 12.0
MIN_PAIR_EVIDENCE = 36.0
#: A pair has to occur in this many positive texts.
MIN_PAIR_DOCUMENTS = 20
#: Terms compared with all others at once, and texts counted at once; both bound the driver's memory.
_TERMS, _TEXTS = 256, 1024


class FactorizationMachine(NamedTuple):
    """``weights`` and ``factors`` of the terms in ``terms`` (sorted); other terms count nothing."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, terms: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text; ``terms`` from ``at[i]`` to ``at[i + 1]`` are those of text i."""
        n = len(at) - 1
        if not len(self.terms):
            return np.full(n, _sigmoid(np.array(self.bias)))
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        row, place = np.repeat(np.arange(n), np.diff(at))[known], place[known]
        return _sigmoid(_margin(row, place, n, self.bias, self.weights, self.factors)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margin(row, place, n, bias, weights, factors):
    sums = np.stack([np.bincount(row, factors[place, f], n) for f in range(factors.shape[1])], 1)
    squares = np.bincount(row, (factors[place] ** 2).sum(1), n)
    return bias + np.bincount(row, weights[place], n) + 0.5 * ((sums**2).sum(1) - squares), sums


def distinct_terms(column: pa.Array, bits: int = HASH_BITS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per chunk of texts: first row, past the last row, the distinct hashed terms, and where each text's begin."""
    for texts in text_chunks(column):
        words, at = word_hashes(_without_marks(texts))
        row = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
        pairs = np.unique(row << np.uint64(bits) | words >> np.uint64(64 - bits))
        rows = pairs >> np.uint64(bits)
        yield texts.first, texts.last, (pairs & np.uint64((1 << bits) - 1)).astype(np.int64), np.searchsorted(
            rows, np.arange(len(at), dtype=np.uint64)
        )


_MARKS = np.arange(256, dtype=np.uint8)
_MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 0x20


def _without_marks(texts):
    """Texts with ASCII punctuation as spaces, so that it does not stick to words."""
    return texts._replace(data=_MARKS[texts.data])


def fit(terms: list[np.ndarray], labels: np.ndarray, factors: int = FACTORS, epochs: int = 12, min_steps: int = 600, seed: int = 7) -> FactorizationMachine:
    """Fit by stochastic gradient descent with step sizes per parameter.

    A term counts if it is telling by itself or in a pair.  By itself it has to be in three texts, and its share of
    positive texts must not be within chance (a likelihood ratio statistic of 12, which one term in two thousand
    reaches by chance).  A pair is telling if texts with both terms are positive far more often than those with
    either (a statistic of 36, as there are millions of pairs).  The result depends only on the texts, their order
    and labels.
    """
    sizes = np.fromiter(map(len, terms), np.int64, len(terms))
    flat = np.concatenate(terms) if terms else np.zeros(0, np.int64)
    names, place, count = np.unique(flat, return_inverse=True, return_counts=True)
    share = float(np.clip((labels.sum() + 1) / (len(labels) + 2), 1e-3, 1 - 1e-3))
    positive = np.bincount(place, np.repeat(labels, sizes), len(names))
    evidence = 2 * (_surprise(positive, count * share) + _surprise(count - positive, count * (1 - share)))
    common = (count >= MIN_DOCUMENTS) & (evidence >= MIN_EVIDENCE)
    common[_telling_in_pairs(np.repeat(np.arange(len(terms)), sizes), place, labels, positive, count)] = True
    new = np.cumsum(common) - 1
    keep = common[place]
    row = np.repeat(np.arange(len(terms)), sizes)[keep]
    place, names = new[place[keep]], names[common]
    at = np.searchsorted(row, np.arange(len(terms) + 1))
    rng = np.random.default_rng(seed)
    bias, w = float(np.log(share / (1 - share))), np.zeros(len(names))
    v = rng.normal(0, 0.01, (len(names), factors))
    w_seen, v_seen, b_seen = np.full(len(names), 1e-6), np.full((len(names), factors), 1e-6), 1e-6
    rate, decay, size = 0.1, 1e-3, 256
    epochs = max(epochs, -(-min_steps * size // max(len(terms), size)))
    for _ in range(epochs if len(names) else 0):
        order = rng.permutation(len(terms))
        for batch in np.array_split(order, max(1, len(order) // size)):
            counts = at[batch + 1] - at[batch]
            r = np.repeat(np.arange(len(batch)), counts)
            p = place[np.arange(counts.sum()) + np.repeat(at[batch] - np.append(0, np.cumsum(counts)[:-1]), counts)]
            margin, sums = _margin(r, p, len(batch), bias, w, v)
            error = (_sigmoid(margin) - labels[batch]) / len(batch) * 16
            used, back = np.unique(p, return_inverse=True)
            g = np.bincount(back, error[r], len(used)) + decay * w[used]
            w_seen[used] += g * g
            w[used] -= rate * g / np.sqrt(w_seen[used])
            pull = error[r, None] * (sums[r] - v[p])
            g = np.stack([np.bincount(back, pull[:, f], len(used)) for f in range(factors)], 1) + decay * v[used]
            v_seen[used] += g * g
            v[used] -= 0.3 * rate * g / np.sqrt(v_seen[used])
            b_seen += (g0 := error.sum()) ** 2
            bias -= rate * g0 / np.sqrt(b_seen)
    return FactorizationMachine(names, float(bias), w, v)


def _telling_in_pairs(row: np.ndarray, place: np.ndarray, labels: np.ndarray, positive: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Terms of pairs that tell more together than the more telling one does alone."""
    often = np.flatnonzero(positive >= MIN_PAIR_DOCUMENTS)
    number = np.full(len(count), -1)
    number[often] = np.arange(len(often))
    kept = number[place] >= 0
    row, term = row[kept], number[place[kept]]
    alone = (positive[often] + 1) / (count[often] + 2)
    telling = np.zeros(len(often), bool)
    for a in range(0, len(often), _TERMS):
        # Texts with both terms, all and positive ones, for a block of terms against all others.
        both = np.zeros((2, min(_TERMS, len(often) - a), len(often)), np.float32)
        for first in range(0, len(labels), _TEXTS):
            low, high = np.searchsorted(row, [first, first + _TEXTS])
            holds = np.zeros((min(_TEXTS, len(labels) - first), len(often)), np.float32)
            holds[row[low:high] - first, term[low:high]] = 1
            own = holds[:, a : a + _TERMS]
            both[0] += own.T @ holds
            hits = labels[first : first + _TEXTS] > 0
            both[1] += own[hits].T @ holds[hits]
        x, y = np.nonzero(both[1] >= MIN_PAIR_DOCUMENTS)
        n, hits = both[0][x, y].astype(float), both[1][x, y].astype(float)
        expected = np.maximum(alone[a + x], alone[y])
        evidence = 2 * (_surprise(hits, n * expected) + _surprise(n - hits, n * (1 - expected)))
        found = (a + x != y) & (hits > n * expected) & (evidence >= MIN_PAIR_EVIDENCE)
        telling[a + x[found]] = telling[y[found]] = True
    return often[telling]


def _surprise(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return seen * np.log(np.maximum(seen, 1e-9) / expected)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> FactorizationMachine:
    """Fit a model on the labelled documents, at most ``max_examples`` of them, chosen by a hash of their ids.

    Labels that are null or belong to no document are ignored; without any label every score is 0.5.
    """
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = known.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")).orderBy(
        F.xxhash64("_id", F.lit(11)), "_id", "_label"
    ).limit(max_examples)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, terms, at in distinct_terms(batch.column("_text")):
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(terms, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id")[first:last], batch.column("_label")[first:last], lists], ["_id", "_label", "terms"]
                )

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = (
        texts.join(F.broadcast(chosen), "_id")  # at most max_examples rows of two numbers
        .select("_id", "_label", "_text")
        .mapInArrow(features, "_id bigint, _label double, terms array<int>")
        .toArrow()
        .sort_by([("_id", "ascending"), ("_label", "ascending")])
    )
    flat = rows.column("terms").combine_chunks()
    at = flat.offsets.to_numpy() if len(flat) else np.zeros(1, int)
    values = flat.values.to_numpy().astype(np.int64) if len(flat) else np.zeros(0, np.int64)
    return fit([values[a:b] for a, b in zip(at[:-1], at[1:])], rows.column("_label").to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``toxicity`` (0 to 1) of every document.

    The whole text counts.  A null or empty text gets the score of a text without known terms.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, terms, at in distinct_terms(batch.column("_text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array(model.scores(terms, at))], ["doc_id", "toxicity"]
                )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("_text"))
    return texts.mapInArrow(score, "doc_id bigint, toxicity double")


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns included, whose text scores below ``threshold``."""
    fields, columns = docs.schema, docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(terms, at) for _, _, terms, at in distinct_terms(batch.column(columns.index(text_col)))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < threshold))

    return docs.mapInArrow(clean, fields)
