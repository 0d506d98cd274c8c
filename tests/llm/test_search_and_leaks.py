"""Periodic runs, ranked search and benchmark leaks against brute force, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from retailflow.llm.leaks import benchmark_leaks
from retailflow.llm.periodic_runs import find_runs, periodic_runs
from retailflow.llm.search import best_documents, best_pairs, hierarchy

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text: str | None) -> list[str]:
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def runs_by_brute_force(words: list, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_periods * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_brute_force():
    rng = random.Random(0)
    for _ in range(1500):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 60))]
        if len(words) > 8 and rng.random() < 0.5:
            first, period = rng.randrange(len(words)), rng.randint(1, 9)
            for i in range(first + period, len(words)):
                words[i] = words[i - period]
        for least in ((6, 4), (2, 2)):
            assert [tuple(r) for r in find_runs(np.array(words, np.int64), *least).tolist()] == runs_by_brute_force(words, *least)


def test_texts_lose_the_repeats_of_runs(spark):
    long_text = "x " + "a b c " * 50_000
    texts = [None, "", " \n", "A a A a A a A a", "so it is is is is is is\tis it\x0bso", "one two three " * 5 + "end", long_text, "word"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "b " * 9), (3, texts[3])], "doc_id bigint, text string").selectExpr("*", "1 runs", "2 words")
    found = {(r["doc_id"], r["n_words"]): r for r in periodic_runs(docs).collect()}
    collapsed = {k[0]: r["collapsed"] for k, r in found.items()}
    assert collapsed == {0: "", 1: "", 2: "", 3: "A a", 4: "so it is it so", 5: "one two three end", 6: "x a b c", 7: "word", None: "b"}
    assert [tuple(r) for r in found[6, 150_001]["runs"]] == [(1, 150_000, 3)] and found[0, 0]["runs"] == []
    assert periodic_runs(docs).count() == len(texts) + 2 and periodic_runs(docs.limit(0)).count() == 0


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(["na", "Ré", "to", "LI", "9"]) + rng.choice(["", "", "m"]) + rng.choice([" ", " ", ", ", "-\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(7)
    texts = [prose(rng, n) for n in (30, 25, 12, 10, 9, 3, 1)] + ["...", None]
    return [*enumerate(texts), (1, prose(rng, 20)), (None, prose(rng, 15)), (20, texts[0])]


@pytest.fixture(scope="module")
def texts(items):
    rng = random.Random(8)
    found = [prose(rng, rng.randint(1, 80)) for _ in range(150)]
    for k in range(60):
        words = plain(rng.choice(items)[1])
        a = rng.randint(0, len(words))
        found.append(prose(rng, 20) + "; ".join(words[a : a + rng.randint(5, 20)]).upper() + " " + prose(rng, 5))
    return [None, "", "?!", "é", *found, *found[:3], prose(rng, 30_000)]


@pytest.mark.parametrize("part_bytes", [2_000_000, 100])
def test_leaks_match_brute_force(spark, items, texts, part_bytes):
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[5])], "doc_id bigint, text string").selectExpr("*", "1 items", "'x' name")
    found = {r["doc_id"]: r for r in benchmark_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string"), part_bytes=part_bytes).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        words, hit, named = plain(text), set(), set()
        places = {}
        for a in range(len(words)):
            for n in range(1, 11):
                places.setdefault(tuple(words[a : a + n]), []).append(a)
        for name, item in items:
            asked = plain(item)
            for a in range(max(len(asked) - 10, 0) + 1 if asked else 0):
                window = tuple(asked[a : a + 10])
                for at in places.get(window, []):
                    if at + len(window) <= len(words):
                        hit.update(range(at, at + len(window)))
                        named.update([str(name)] if name is not None else [])
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(named))
        for span in row["spans"]:
            assert plain(text[span["start"] : span["end"]]) == words[span["first_word"] : span["last_word"] + 1]
    assert benchmark_leaks(docs.limit(0), docs, item_id_col="doc_id").count() == 0
    assert {r["n_hit"] for r in benchmark_leaks(docs, docs.limit(0), item_id_col="doc_id").collect()} == {0}


def test_node_bounds_lose_no_pair():
    rng = np.random.default_rng(3)
    for sizes in ((1, 1), (5, 300), (100, 9), (70, 600)):
        queries, documents = (rng.integers(0, 50, (n, 12)) * (rng.random((n, 12)) < 0.3) for n in sizes)
        scores, needed = queries @ documents.T, rng.integers(1, 3000, sizes[0])
        q, d, s = best_pairs(hierarchy(queries), hierarchy(documents), needed)
        assert sorted(zip(q, d, s)) == [(a, b, scores[a, b]) for a, b in zip(*np.nonzero(scores >= needed[:, None]))]


@pytest.mark.parametrize("part_bytes", [256_000, 3000])
def test_ranking_matches_brute_force(spark, items, texts, part_bytes):
    docs = spark.createDataFrame([*enumerate(texts), (None, "na to")], "doc_id bigint, text string").selectExpr("*", "1 rank", "'x' name").repartition(3)
    unique = [(k, t) for k, (_, t) in enumerate(items)]
    rows = best_documents(docs, spark.createDataFrame(unique, "item_id bigint, text string"), part_bytes=part_bytes).collect()
    found = sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in rows)
    counts = [Counter(plain(t)) for t in [*texts, "na to"]]
    sizes = [sum(c.values()) for c in counts]
    documents, length, expected = sum(map(bool, sizes)), sum(sizes), []
    for name, item in unique:
        weights = Counter()
        for term, times in Counter(plain(item)).items():
            weights[term] = times * math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(term in c for c in counts) + 1)))
        scores = [
            (-sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * n * documents // length))) for t, w in weights.items() if c[t]), i)
            for i, (c, n) in enumerate(zip(counts[:-1], sizes))
        ]
        expected += [(name, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:20], 1) if s]
    assert found == expected and len(found) > 100
    assert best_documents(docs.limit(0), docs, query_id_col="doc_id").count() == best_documents(docs, docs.limit(0), query_id_col="doc_id").count() == 0
