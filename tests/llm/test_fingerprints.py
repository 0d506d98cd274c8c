from __future__ import annotations

import numpy as np

from retailflow.llm.fingerprints import Sketches, compare_versions, differences, likeness, paragraph_digests


def test_many_copies_of_short_paragraphs_have_digests_of_their_own():
    # Text made up for the test: marks and single letters, thousands of times.
    digests = paragraph_digests("\n".join(["A!!", "B!!", "of!", "a.", "É?"] * 4000))
    assert len(np.unique(digests)) == len(digests) == 20_000


def test_differences_are_recovered_whatever_their_number():
    rng = np.random.default_rng(1)
    pools = [rng.integers(1, 2**63, n).astype(np.uint64) for n in (0, 1, 30, 400, 5000)]
    pairs = [(a, b) for a in pools for b in pools]
    for (a, b), (only_a, only_b) in zip(pairs, differences([a for a, _ in pairs], [b for _, b in pairs])):
        assert set(only_a.tolist()) == set(a.tolist()) - set(b.tolist())
        assert set(only_b.tolist()) == set(b.tolist()) - set(a.tolist())


def test_likeness():
    texts = ["One. Two. Three. Four.", "One. Two. Three. Five.", "", None, "Six."]
    sets = [paragraph_digests(t) for t in texts]
    assert likeness([sets[0]] * 2, [sets[0], sets[1]]).tolist() == [1.0, 0.6]
    assert likeness([sets[2], sets[2]], [sets[3], sets[4]]).tolist() == [1.0, 0.0]
    assert Sketches([sets[0], sets[0]]).texts()[0] == Sketches([sets[1], sets[0]]).texts()[1]


def test_compare_versions_keeps_other_columns(spark):
    rows = [(1, "One. Two.", "One. Two."), (2, None, "One."), (2, None, "One.")]
    df = spark.createDataFrame(rows, "fingerprint_of int, old string, new string")
    out = compare_versions(df, "old", {"new": "new"}).orderBy("fingerprint_of").collect()
    assert [r["near_new"] for r in out] == [1.0, 0.0, 0.0]
    assert out[0]["fingerprint"] == out[0]["new_fingerprint"]
    assert compare_versions(df.limit(0), "old", {"new": "new"}).count() == 0


def test_texts_without_sentences_compare_too():
    # Made-up lists of words, of which one differs in its last third.
    words = [f"w{k * 7919 % 1000}" for k in range(600)]
    whole, edited = paragraph_digests(" ".join(words)), paragraph_digests(" ".join(words[:400] + words[:200]))
    assert 0.4 < likeness([whole], [edited])[0] < 0.9
