"""The corpus operators on small made-up tables, against brute force where a rule defines the result."""

from __future__ import annotations

import gzip
import itertools
import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm import near_duplicates as near
from retailflow.operators.components import connected_components
from retailflow.llm.licenses import canonical_digest, scan_licenses
from retailflow.llm.license_texts import KNOWN_TEXTS, notices
from retailflow.llm.mixing import mix_documents, mix_report
from retailflow.llm.near_duplicates import drop_near_duplicates, near_duplicates
from retailflow.llm.packing import deal, pack_documents, sequence_sizes
from retailflow.llm.quality import judge_quality
from retailflow.llm.repeated_text import Suffixes, _settled_and_asked, cut_repeats, repeat_report
from retailflow.llm.reputation import UrlRule, judge_urls
from retailflow.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from retailflow.llm.warc import read_warc, salvage, write_warc

SCHEMA = "doc_id bigint, text string, source string, size string, key string, component string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts, sources=itertools.cycle(["a", "b", None])):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, s, "x", None, "y") for (i, t), s in zip(enumerate(texts), sources)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    near = [" ".join(w if i % 97 else "changed" + str(k) for i, w in enumerate(base, k)) for k in range(12)]
    passage = " ".join(prose(2, 60))
    sharing = [" ".join(prose(10 + k, 150)) + "\n" + passage + "\n" + " ".join(prose(50 + k, 20)) for k in range(6)]
    long_text = " ".join(prose(3, 30_000))
    return [None, "", " \n", "one two", "One  two", *near, *near[:2], *sharing, long_text, "ab. " * 200, "x"]


def shingles(text):
    words = WORDS.findall((text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4)) if len(words) > 4 else frozenset([tuple(words)] if words else [])


def groups_by_brute_force(sets):
    group = list(range(len(sets)))
    for _ in sets:
        for i, j in itertools.combinations(range(len(sets)), 2):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates_match_brute_force(spark, texts):
    sets = [shingles(t) for t in texts]
    group = groups_by_brute_force(sets)
    found = {r["doc_id"]: r for r in near_duplicates(table(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))
    kept = drop_near_duplicates(table(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group)) and kept.columns == table(spark, texts).columns
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("representatives", [0, 2, 64])
def test_large_clusters_lose_no_link(spark, monkeypatch, representatives):
    monkeypatch.setattr(near, "CLUSTER_BLOCK", 5)
    monkeypatch.setattr(near, "REPRESENTATIVES", representatives)
    words = prose(80, 900)
    # Each text is linked with its next three only; a wider step in the middle makes candidates, but no link.
    starts = [8 * k + 40 * (k >= 20) for k in range(40)]
    texts = [" ".join(words[a : a + 200]) for a in starts]
    group = groups_by_brute_force([shingles(t) for t in texts])
    assert sorted(set(group)) == [0, 20]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    one, other, third = (" ".join(prose(k, 300)) for k in (70, 71, 72))
    rows = [(1, one), (5, one + " more"), (5, other), (7, third), (7, third), (7, third), (8, None), (8, None), (None, ""), (9, other + " more"), (9, one + " again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates(docs)
    assert found.count() == len(rows)
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found.filter("kept").collect()) == [(0, 0), (1, 1), (5, 5), (7, 7), (8, 8)]
    kept = drop_near_duplicates(docs)
    expected = [(0, ""), (1, one), (5, other), (7, third), (8, "")]
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == expected
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in cut_repeats(kept).collect()) == expected


def test_components_of_a_long_path(spark):
    order = random.Random(5).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order, order[1:]), (1000, 1001), (7, 7)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 1000: 1000, 1001: 1000}


def assert_repeats_match_brute_force(spark, texts):
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for r in raw:
        for i in range(len(r) - 199):
            seen[r[i : i + 200]] = seen.get(r[i : i + 200], 0) + 1
    found = {r["doc_id"]: r for r in repeat_report(table(spark, texts)).collect()}
    for i, r in enumerate(raw):
        gone = np.zeros(len(r) + 1, bool)
        for a in range(len(r) - 199):
            if seen[r[a : a + 200]] > 1:
                gone[a : a + 200] = True
        assert (found[i]["n_bytes"], found[i]["n_removed"]) == (len(r), gone.sum())


def test_repeats_match_brute_force(spark, texts):
    assert_repeats_match_brute_force(spark, texts)
    cut = {r["doc_id"]: r for r in cut_repeats(table(spark, texts)).collect()}
    assert cut[0]["text"] is None and cut[3]["text"] == "one two" and cut[3]["size"] == "x"


@pytest.mark.parametrize("size", [90, 195])
def test_a_phrase_in_very_many_texts_is_spread(spark, size):
    phrase = " ".join(prose(90, 80)).encode()[:size].decode("utf-8", "ignore")
    texts = [" ".join(prose(1000 + k, 40)) + phrase + " ".join(prose(5000 + k, 40)) for k in range(2500)]
    # Some share a little more than the phrase, a few of them enough for a repeat.
    texts += [" ".join(prose(9000 + k, 40)) + "x" * (k % 9) + phrase + "y" * (k * 20 % 130) + " ".join(prose(9100 + k, 40)) for k in range(60)]
    _, around = _settled_and_asked(table(spark, texts), "doc_id", "text")
    assert around.filter(F.octet_length("around") < 200).count() > 1000  # digests
    assert around.groupBy("anchor").count().agg({"count": "max"}).first()[0] <= 1000
    assert_repeats_match_brute_force(spark, texts)


def test_suffixes_are_sorted_and_found_without_hashes_too():
    data = np.frombuffer(b"abracadabra" * 60, np.uint8)
    at = np.arange(0, 400, 3)
    suffixes, segment = Suffixes(data), np.zeros(len(at), np.int64)
    ordered = [data[a : a + 200].tobytes() for a in suffixes.sort(at, segment)]
    assert ordered == sorted(ordered)
    assert suffixes.repeated(at, segment).tolist() == suffixes._repeated_bytes(at, segment).tolist() != []


def test_mix_meets_its_targets(spark):
    docs = table(spark, [" ".join(prose(k, 20 + k % 50)) for k in range(600)] + [None, ""])
    rows = mix_report(docs).collect()
    targets = {r["target"] for r in rows}
    for target in targets:
        assert abs(sum(r["taken"] for r in rows if r["target"] == target) - target) <= 70
    assert sum(targets) == pytest.approx(sum(r["size"] for r in rows))
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(r["taken"] for r in rows)
    assert mix_report(docs.limit(0)).count() == 0 and mix_documents(docs.limit(0)).count() == 0


def test_pieces_fill_sequences_without_gaps():
    rng = random.Random(3)
    sizes = [rng.choice([1, 5, 300, 900, 20_000]) for _ in range(300)]
    sources = [rng.choice(["hot", "hot", "a", None]) for _ in sizes]
    pieces = list(deal(sources, sizes, {"hot": 0.5, "a": 0.25, None: 0.25}, {"a": -4000.0}))
    at, filled = dict.fromkeys(range(len(sizes)), 0), {}
    for doc, start, length, sequence, offset in pieces:
        assert start == at[doc] and offset == filled.get(sequence, 0) and length > 0
        at[doc] += length
        filled[sequence] = offset + length
    assert list(at.values()) == sizes
    assert list(filled.values()) == sequence_sizes(sum(sizes))


def test_packed_ids_are_those_of_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [*texts, "Don't STOP!! ÉTÉ, 3½ é naïve x <|endoftext|> Σας ΟΔΟΣ", texts[5]]
    got: dict[int, bytes] = {}
    for r in pack_documents(table(spark, odd), path, partitions=3).orderBy("doc_id", "start").collect():
        got[r["doc_id"]] = got.get(r["doc_id"], b"") + bytes(r["ids"])
    tokenizer = Tokenizer.from_file(path)
    for i, t in enumerate(odd):
        assert np.frombuffer(got[i], "<u4").tolist() == tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
    assert pack_documents(table(spark, odd).limit(0), path).count() == 0


def test_quality_keeps_prose_and_drops_junk(spark):
    good = [" ".join(prose(k, 120)) for k in range(60)]
    junk = [" ".join(w + "***" for w in prose(k, 120)) for k in range(100, 112)]
    rows = {r["doc_id"]: r for r in judge_quality(table(spark, [*good, *junk, None, "", "a b c " * 100])).collect()}
    assert all(rows[i]["kept"] for i in range(60)) and not any(rows[i]["kept"] for i in range(60, 75))
    assert rows[74]["n_repeat_words"] == 300 and rows[74]["base_failed"]
    assert judge_quality(table(spark, []).limit(0)).count() == 0


def test_url_verdicts(spark):
    rules = [UrlRule("allow", "com", "/"), UrlRule("block", "bad.com", "/x/"), UrlRule("block", "net", "/")]
    urls = ["https://A.bad.com/x/1?q", "http://bad.com/y", "http://notbad.com/x/", "ftp://n.net/", "http://k.org/", "none", None]
    rows = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()}
    assert [rows[i]["rule"] for i in range(7)] == ["bad.com/x/", "com/", "com/", "net/", None, None, None]
    assert [rows[i]["verdict"] for i in range(7)] == ["block", "allow", "allow", "block", "allow", "allow", "allow"]
    assert (rows[0]["host"], rows[0]["path"], rows[5]["host"], rows[6]["path"]) == ("a.bad.com", "/x/1", "", "")


def test_toxicity_learns_a_word(spark):
    # "grumblewort" stands for an insult.
    texts = [" ".join(prose(k, 40) + ["Grumblewort!"] * (k % 4 == 0)) for k in range(400)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(301, None), (None, 1)], "doc_id bigint, toxic int")
    model = train_toxicity(docs, labels)
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, model).collect()}
    assert all((scores[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400)) and scores[400] == scores[401] < 0.5
    assert sorted(r["doc_id"] for r in drop_toxic(docs, model).collect()) == [k for k in range(402) if scores[k] < 0.5]
    assert {r["toxicity"] for r in score_toxicity(docs, train_toxicity(docs, labels.limit(0))).collect()} == {0.5}


def test_licenses_in_other_words(spark):
    mit = "Copyright (c) 2020 Someone\n\n" + KNOWN_TEXTS["MIT"][0].upper().replace("LICENSE", "LICENCE").replace(",", " ,")
    rows = {r["doc_id"]: r for r in scan_licenses(table(spark, [mit, "words\nreleased under the mit licence\nwords", None, "words"])).collect()}
    assert [rows[i]["license"] for i in range(4)] == ["MIT", None, None, None]
    assert rows[1]["notices"] == ["MIT"] and rows[2]["notices"] == []


@pytest.mark.parametrize("name", ["MIT", "ISC"])
def test_licenses_at_any_line_width(name):
    body = KNOWN_TEXTS[name][0]
    digest = canonical_digest(body)
    # The holders are made up for the test.
    holders = ["", "Copyright (c) 2020 Some One\n", "Copyright 2019-2021, Some One <a@b.example> and others. All rights reserved.\n\n", "Copyright Some One, Inc.\n\n", "© 2001 A\n© 2002 B\n"]
    for width in [*range(40, 121), 10_000]:
        wrapped = "\n\n".join(textwrap.fill(p, width) for p in body.split("\n\n"))
        for holder in holders:
            assert canonical_digest(holder + wrapped) == digest, (width, holder)
        assert canonical_digest(textwrap.fill(holders[1] + body, width)) == digest, width
    assert canonical_digest(" * Copyright (c) 2020 Some One\n *\n * " + body.replace("\n", "\n * ")) == digest


def test_whole_licenses_and_usual_notices(spark):
    # The holders are made up for the test.
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"]
    whole = ["\n\n".join(textwrap.fill(p, 90) for p in KNOWN_TEXTS[n][0].split("\n\n")) for n in names]
    whole[-1] = "BSD 3-Clause License\n\nCopyright (c) 2020, Some One\nAll rights reserved.\n\n" + KNOWN_TEXTS["BSD-3-Clause"][0].split("reserved.")[1].replace(
        "the University", "Some One"
    ).replace("REGENTS", "COPYRIGHT HOLDERS")
    lines = {
        "Licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This file is distributed under the terms of the GNU Lesser General Public License v2.1 or later": "LGPL-2.1",
        "This work is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Released under the Own License.": "Own-1.0",
    }
    known = {**KNOWN_TEXTS, "Own-1.0": notices("Own License")}
    rows = {r["doc_id"]: r for r in scan_licenses(table(spark, [*whole, *(f"words\n{x}\nwords" for x in lines)]), known).collect()}
    assert [rows[i]["license"] for i in range(len(rows))] == [*names, *[None] * len(lines)]
    assert [rows[len(names) + i]["notices"] for i in range(len(lines))] == [[n] for n in lines.values()]


def test_archives_of_other_names_and_members_of_several_records(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Record-ID: <%d>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    first, second, third = (record % k for k in range(3))
    (tmp_path / "x.warc.gz").write_bytes(gzip.compress(first + b"no record\n" + second) + gzip.compress(third))
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [r["record_id"] for r in rows] == ["<0>", None, "<1>", "<2>"]
    assert [r["problem"] for r in rows] == [None, "no version line", None, None]


def test_archives_survive_damage(spark, tmp_path):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", "WARC/1.1\r\n\r\nno record"), (5, "u", "é" * 999)]
    folder = str(tmp_path / "warc")
    write_warc(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), folder)
    rows = {r["record_id"]: r for r in read_warc(spark, folder).collect()}
    assert len(rows) == 5 and rows["<urn:page:1>"]["refers_to"] == "<urn:page:2>" and rows["<urn:page:1>"]["payload_bytes"] == 4
    assert bytes(rows["<urn:page:5>"]["payload"]).decode() == "é" * 999 and bytes(rows["<urn:page:3>"]["payload"]) == b""
    data = next(p for p in (tmp_path / "warc").glob("part-*")).read_bytes()
    whole = list(salvage(data))
    # Deliberately damaged: a byte of the fourth page's payload is changed.
    third = next(r for r in whole if r.headers["warc-record-id"] == "<urn:page:4>")
    at = data.index(b"no record")
    broken = data[:at] + b"N" + data[at + 1 :]
    parts = list(salvage(broken))
    assert [(r.start, r.end) for r in parts if r.problem] == [(third.start, third.end)]
    assert sum(not r.problem for r in parts) == 4
    members = [gzip.compress(data[r.start : r.end]) for r in whole]
    members[1] = members[1][:40] + b"\0\0\0" + members[1][43:]
    parts = list(salvage(b"".join(members)))
    assert [bool(r.problem) for r in parts] == [False, True, False, False, False]
    assert parts[1].end == len(members[0]) + len(members[1])


def test_sources_stop_at_three_times_their_size(spark):
    # Source a is small and weighs most, so it reaches its limit; every bucket of keys holds some of its documents.
    rows = [(k, "w " * (k % 4), "a") for k in range(5000)] + [(k, "w " * 90, ["b", "c", None][k % 3]) for k in range(5000, 6500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mix_report(docs).collect()
    sizes = {s: sum(len(t.split()) for _, t, own in rows if own == s) for s in ("a", "b", "c", None)}
    left, targets, weights = sum(sizes.values()), {}, {"a": 5, "b": 2, "c": 1, None: 5}
    while weights:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in share if share[s] > 3 * sizes[s]] or list(share)
        for s in full:
            targets[s] = min(share[s], 3 * sizes[s])
            left -= targets[s]
            del weights[s]
    assert targets["a"] == 3 * sizes["a"]
    source = {k: s for k, _, s in rows}
    for s, target in targets.items():
        own = [r for r in found if source[r["doc_id"]] == s]
        assert {round(r["target"], 3) for r in own} == {round(target, 3)}
        assert abs(sum(r["taken"] for r in own) - target) <= 45 and all(r["taken"] <= 3 * r["size"] for r in own)
    alone = mix_report(docs.filter("source = 'a'")).collect()
    assert all(r["taken"] == r["size"] for r in alone)
    assert {r["taken"] for r in mix_report(docs.filter("text = ''")).collect()} == {0}
