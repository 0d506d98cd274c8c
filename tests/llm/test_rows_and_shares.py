"""Rows that share an id or have none, shares of sources, pairs of terms, and the whole pipeline; all texts are made up for the tests."""

from __future__ import annotations

import gzip
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from retailflow.llm.licenses import scan_licenses
from retailflow.llm.packing import MIN_PIECE, deal, pack_documents
from retailflow.llm.quality import judge_quality
from retailflow.llm.repeated_text import cut_repeats, repeat_report
from retailflow.llm.reputation import UrlRule, judge_urls
from retailflow.llm.toxicity import fit
from retailflow.llm.warc import read_warc, salvage, write_warc


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))


def test_repeats_of_texts_that_share_an_id(spark):
    shared, own, other = prose(1, 60), prose(2, 100), prose(3, 80)
    rows = [(1, own + shared), (1, other), (None, shared + other[:50]), (None, None), (2, own[:150])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 _doc", "2 place")
    kept = sorted((r["doc_id"] or 0, r["text"] or "") for r in cut_repeats(docs).collect())
    assert kept == sorted([(1, own), (1, other), (0, other[:50]), (0, ""), (2, own[:150])]) and cut_repeats(docs).columns == docs.columns
    assert sorted(r["n_removed"] for r in repeat_report(docs).collect()) == [0, 0, 0, len(shared.encode()), len(shared.encode())]


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    pages = [(1, "u", "one"), (1, "u", "two"), (2, "u", "one"), (None, "u", "three"), (None, "u", "one")]
    write_warc(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "w"))
    rows = read_warc(spark, str(tmp_path / "w")).collect()
    assert len(rows) == 5 and {bytes(r["payload"]) for r in rows if r["payload"] is not None} == {b"one", b"two", b"three"}


def test_compressed_archives_take_linear_time():
    noise = np.random.default_rng(0).integers(0, 256, 20_000).astype(np.uint8).tobytes()
    member = gzip.compress(b"WARC/1.1\r\nWARC-Record-ID: <a>\r\nContent-Length: 20000\r\n\r\n" + noise + b"\r\n\r\n")
    seconds = []
    for n in (400, 3200):
        start = time.process_time()
        assert sum(r.problem is None for r in salvage(member * n)) == n
        seconds.append(time.process_time() - start)
    assert seconds[1] < 20 * seconds[0]


@pytest.mark.parametrize("text, name", [
    ('Licensed under the Apache License, Version 2.0 (the "License");', "Apache-2.0"),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
    ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
     "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.", "GPL-3.0"),
])
def test_usual_headers_name_their_licence(spark, text, name):
    docs = spark.createDataFrame([(1, f"words\n\n{text}\n\nwords")], "doc_id bigint, text string")
    assert scan_licenses(docs).first()["notices"] == [name]


def test_sources_keep_their_shares_in_every_stretch():
    rng = random.Random(4)
    shares = {"a": 0.6, "b": 0.3, None: 0.1}
    sources = [s for s in shares for _ in range(400)]
    sizes = [rng.choice([1, 40, 900, 7000]) for _ in sources]
    left, taken = Counter(), Counter()
    for s, n in zip(sources, sizes):
        left[s] += n
    pieces = defaultdict(list)
    for doc, _, length, sequence, _ in deal(sources, sizes, shares, {}):
        pieces[sequence].append((sources[doc], length))
    checked = 0
    for sequence in sorted(pieces):
        for source, length in pieces[sequence]:
            taken[source] += length
        if any(taken[s] == left[s] for s in shares):
            break
        checked += 1
        assert all(abs(taken[s] - share * sum(taken.values())) <= 2 * MIN_PIECE for s, share in shares.items())
    assert checked > 50


def test_copies_lie_in_different_sequences(spark):
    docs = spark.createDataFrame([(k, prose(k, 300), "a") for k in range(60) for _ in range(3)], "doc_id bigint, text string, source string")
    places = defaultdict(set)
    for r in pack_documents(docs, corpus_pipeline.word_tokenizer(), partitions=4).filter("start = 0").collect():
        places[r["doc_id"]].add(r["sequence_id"])
    assert sum(len(p) == 1 for p in places.values()) <= 6


def test_a_pair_of_neutral_terms_is_learnt():
    rng = np.random.default_rng(1)
    texts, labels = [], []
    for _ in range(3000):
        # Terms 1 and 2 are as common alone in clean texts as other words; together they make a text toxic.
        one, two = rng.random(2) < 0.3
        texts.append(np.unique([*rng.integers(100, 3000, 60), *[1] * int(one), *[2] * int(two)]))
        labels.append(float(one and two))
    labels = np.array(labels)
    model = fit(texts[:2400], labels[:2400])
    held_out = texts[2400:]
    found = model.scores(np.concatenate(held_out), np.append(0, np.cumsum([len(t) for t in held_out]))) >= 0.5
    assert (found == (labels[2400:] == 1)).mean() > 0.98


def test_the_pipeline_handles_null_and_repeated_rows(spark, tmp_path):
    texts = [prose(k, 60 + k % 90) for k in range(120)]
    rows = [(k, t, "en", ["a", "a", "b", None][k % 4], len(t)) for k, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, None, None, None, None), (500, None, "en", "b", 0), (501, "", "en", "b", 0), (4, texts[9] + " more", "en", "a", 9)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, int(k % 40 == 0)) for k in range(60)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    taken = {r["doc_id"] for r in pieces}
    assert len(taken) > 60 and taken <= {None, 500, 501, *range(120)}
    ends = Counter(r["sequence_id"] for r in pieces)
    assert sum(r["length"] for r in pieces) == sum(max(r["offset"] + r["length"] for r in pieces if r["sequence_id"] == s) for s in ends)


def test_a_host_is_blocked_by_its_domain_alone(spark):
    # No rule names the host shop.evil.co.kr, but all judged pages of its domain are bad, unlike those of its suffix.
    rules = [UrlRule("block", host, "/x/") for host in ("a.evil.co.kr", "b.evil.co.kr")] + [UrlRule("allow", "good.co.kr", "/"), UrlRule("allow", "fine.co.kr", "/")]
    urls = [f"http://{h}.evil.co.kr/x/{k}" for h in "ab" for k in range(60)] + [f"http://{h}.co.kr/{k}" for h in ("good", "fine") for k in range(60)]
    urls += ["http://shop.evil.co.kr/", "http://other.co.kr/", "http://a.evil.co.kr/y/"]
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame([*enumerate(urls)], "page_id int, url string"), rules).collect()}
    assert [(found[k]["rule"], found[k]["verdict"]) for k in (240, 241, 242)] == [(None, "block"), (None, "allow"), (None, "block")]


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " \n \n", "a b c", *("".join(rng.choice(["ab", "é", "#x", "a|b"]) + rng.choice([" ", " ", "\n", "\t\n"]) for _ in range(rng.randint(1, 90))) for _ in range(80))]
    for r in judge_quality(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
