"""Judge the quality of documents by rules that vote, with accuracies learnt without labels.

Each rule votes good (1), bad (0) or abstains (null).  Expectation-maximisation over the votes of all documents
estimates how often each rule is right on good and on bad documents, and each document's probability of being
good follows from its votes.  So one failed rule does not reject a document that the others support.

The votes are DataFrame expressions.  Documents are counted by their pattern of votes before anything else, so
the estimation works on a table of at most 3 ** len(rules) rows however many documents there are.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES, split_words, staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5


def _word_windows(words: str) -> Column:
    """Hashes of all windows of three words of the array column ``words``, in order."""
    w = F.col(words)
    hashes = F.transform(w, lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))


def _covered_words(windows: str) -> Column:
    """Number of words in those windows of three that occur at least twice.

    A window's position replaces the low bits of its hash, so sorting brings equal windows together; neighbours are
    then compared by their full hashes.  In order of position, each repeated window covers three words less those that the next one covers too.
    """
    w = F.col(windows)
    places = F.pow(F.lit(2), F.length(F.bin(F.size(w)))).cast("long")
    placed = F.sort_array(F.transform(w, lambda h, i: h - F.pmod(h, places) + i))
    pairs = F.zip_with(
        placed,
        F.slice(placed, F.lit(2), F.size(w)),
        lambda x, y: F.when(
            (x - F.pmod(x, places) == y - F.pmod(y, places)) & (F.get(w, F.pmod(x, places).cast("int")) == F.get(w, F.pmod(y, places).cast("int"))),
            F.array(F.pmod(x, places), F.pmod(y, places)),
        ),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))
    gaps = F.zip_with(
        starts, F.slice(starts, F.lit(2), F.size(w)), lambda i, j: F.coalesce(F.least(j - i, F.lit(3)), F.lit(3)).cast("long")
    )
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, 0).when(good, 1)


def votes() -> dict[str, Column]:
    """The rules, over the columns of ``measure_documents``; each vote is 1, 0 or null."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    symbols, runs, repeated = F.col("n_symbols") / words, F.col("n_symbol_runs") / words, F.col("n_repeat_words") / words
    length, copies = F.col("word_chars") / words, F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    several = F.col("n_lines") >= 4
    return {
        "symbols": _vote(symbols < 0.02, symbols > 0.2),
        "symbol_runs": _vote(runs == 0, runs > 0.05),
        "repeated_words": _vote(repeated < 0.1, repeated > 0.3),
        "repeated_lines": _vote(several & (copies == 0), several & (copies > 0.3)),
        "word_length": _vote(F.lit(False), ~length.between(3, 7)),
    }


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures per document: ``doc_id, n_words, word_chars, n_symbols, n_symbol_runs, n_lines,
    n_dup_lines, n_repeat_words``.

    ``n_repeat_words`` counts words in windows of three words that occur at least twice in the text, the first
    included.  A null text counts as empty.
    """
    t = F.col("_text")
    lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    measured = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")).select(
        "doc_id",
        F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(t, F.lit(r"[#*$%&|<>]{2,}")).cast("long").alias("n_symbol_runs"),
        lines.alias("_lines"),
        split_words(t).alias("_words"),
    )
    # Columns used several times stay columns of their own, so they are computed once.
    windowed = measured.withColumn("_windows", _word_windows("_words"))
    distinct = F.size(F.array_distinct("_windows")) == F.size("_windows")
    return windowed.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_symbol_runs",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(distinct, 0).otherwise(_covered_words("_windows")).cast("long").alias("n_repeat_words"),
    )


def rule_accuracies(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 200) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation over counted vote patterns.

    Returns the share of good documents and, per rule, the probability of a good vote on a good and on a bad
    document, given that it votes.  Rules are taken to err independently.  The estimation starts from, and is
    held by a hundredth of the documents' weight to, four good documents in five, that hardly ever get a bad
    vote, while bad ones get it from half of the rules.  This also fixes which class is the good one.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    start, right, missed = 0.8, 0.99, 0.5
    held = 0.01 * sum(n for _, n in patterns) + 1
    good, rates = start, [(right, missed)] * n_rules
    for _ in range(rounds):
        weights = [(p, n, quality_probability(p, good, rates)) for p, n in patterns]
        good_now = (held * start + sum(n * q for _, n, q in weights)) / (held + sum(n for _, n, _ in weights))
        rates_now = []
        for r in range(n_rules):
            cast = [(p[r], n * q, n * (1 - q)) for p, n, q in weights if p[r] is not None]
            on_good = (held * right + sum(v * g for v, g, _ in cast)) / (held + sum(g for _, g, _ in cast))
            on_bad = (held * missed + sum(v * b for v, _, b in cast)) / (held + sum(b for _, _, b in cast))
            rates_now.append((on_good, on_bad))
        moved = max([abs(good_now - good), *(abs(a - b) for x, y in zip(rates, rates_now) for a, b in zip(x, y))])
        good, rates = good_now, rates_now
        if moved < 1e-7:
            break
    return good, rates


def quality_probability(pattern: tuple[int | None, ...], good: float, rates: list[tuple[float, float]]) -> float:
    """Probability that a document with these votes is good."""
    odds = math.log(good) - math.log(1 - good)
    for vote, (on_good, on_bad) in zip(pattern, rates):
        if vote is not None:
            odds += math.log(on_good / on_bad) if vote else math.log((1 - on_good) / (1 - on_bad))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def judge_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, keep_probability: float = KEEP_PROBABILITY, **columns
) -> DataFrame:
    """The measures of every document with ``base_failed``, ``quality`` and ``kept``.

    A document fails the base rules with fewer than 50 words, or if more than half of its words lie in repeated
    windows of three.  The others are kept if ``quality``, the posterior probability of being good, is at least
    ``keep_probability``.  A null or empty text has no words and fails; equal rows are judged alike; an empty
    table gives an empty result.
    """
    rules = dict(rules or votes())
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = staged(measure_documents(docs, **columns).withColumn("base_failed", failed))
    voted = measured.withColumn("votes", F.array(*rules.values()))
    counted = voted.groupBy("votes").count().collect()  # at most 3 ** len(rules) rows
    patterns = [(tuple(r["votes"]), r["count"]) for r in counted]
    good, rates = rule_accuracies(patterns)
    odds = F.lit(math.log(good) - math.log(1 - good))
    for i, (on_good, on_bad) in enumerate(rates):
        vote = F.col("votes")[i]
        odds += F.when(vote == 1, math.log(on_good / on_bad)).when(vote == 0, math.log((1 - on_good) / (1 - on_bad))).otherwise(0.0)
    return (
        voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_probability))
        .drop("votes")
    )
