"""Mix the sources of a corpus to target weights.

Every document gets a hash-random key, which orders the documents of its source.  Token counts are summed
over buckets of keys, so the position at which a source's budget ends is found from small sums plus the
sorted documents of one bucket per source.  Documents before that position are taken once more than those
behind it; a source whose target exceeds its size is repeated whole first.

Everything is DataFrame code.  A hot source is spread over all tasks: only its sums meet, and only the one
bucket in which its budget ends (about a thousandth of its documents) is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import broadcast_if_small, split_words, staged

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
BUCKET_BITS = 10


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Targets of each source: its share of the sum of all sizes.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in code point order (null last)
    get ``weights`` in turn, again and again.  A target stops at ``max_epochs`` times the source's size; the
    excess goes to the others by weight until none is above its limit.  Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    limited = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn(
        "_limit", F.col("source_size") * F.lit(float(max_epochs))
    )
    # With sources by limit / weight, those that reach their limit come first.  The level (tokens per unit
    # of weight) that remains after them is the greatest of all levels that this order passes.
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    return (
        limited.withColumn("_level", left / F.sum("_weight").over(onward))
        .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(everything)))
        .drop("_weight", "_limit", "_level")
    )


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Per document its size, and per source where its budget ends.

    Returns ``(sized, cuts)``: ``sized`` has ``doc_id, source, size, key`` per row of ``docs``; ``cuts`` has
    ``source, source_size, target, epochs, last_key`` per source.  A document is taken ``epochs`` times, and
    once more if its key is at most ``last_key`` (null: none is).  The last document taken is the one whose middle word still
    lies within the budget, so a source misses its target by half a document at most.
    """
    sized = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.size(split_words(F.col(text_col))).cast("long").alias("size"),
            _key(F.col(id_col), seed).alias("key"),
        )
    )
    bucket = F.shiftright(F.col("key"), 64 - BUCKET_BITS)
    sums = staged(sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("tokens")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("tokens").alias("source_size")), weights, max_epochs)
    budget = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    budget = staged(budget)

    along = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # The bucket in which the budget ends; what lies before it is taken whole.
    ends = (
        sums.withColumn("before", F.coalesce(F.sum("tokens").over(along), F.lit(0)))
        .alias("s")
        .join(budget.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source")))
        .filter((F.col("rest") > 0) & (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("tokens")))
        .select("s.source", "bucket", "before", "rest")
    )
    ends = broadcast_if_small(staged(ends))
    within = Window.partitionBy("d.source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        sized.alias("d")
        .join(ends.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (bucket == F.col("e.bucket")))
        .withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
        .groupBy("d.source", "e.bucket")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("inside"))
        # None of the bucket's documents fits: the cut is just before the bucket, or there is none before the lowest.
        .select(F.col("source"), F.coalesce("inside", F.try_subtract(F.shiftleft(F.col("bucket"), 64 - BUCKET_BITS), F.lit(1))).alias("last_key"))
    )
    cuts = (
        budget.alias("b")
        .join(last.alias("l"), F.col("b.source").eqNullSafe(F.col("l.source")), "left")
        .select("b.source", "source_size", "target", "epochs", "last_key")
    )
    return sized, staged(cuts)


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes of each document: ``doc_id, size, source_size, target, taken``.

    ``size`` counts words (0 for a null text); ``taken`` is the size times the document's number of copies.
    Documents without a source form a source of their own.  Equal rows get equal results; no rows, no result.
    """
    sized, cuts = mixing_plan(docs, **options)
    return (
        sized.alias("d")
        .join(broadcast_if_small(cuts).alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))
    )


def mix_documents(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: every row of ``docs``, with all its columns, as often as the mix takes it."""
    _, cuts = mixing_plan(docs, seed=seed, id_col=id_col, source_col=source_col, **options)
    plan = broadcast_if_small(
        cuts.select(F.struct("source", "epochs", "last_key").alias("_mix"))
    )
    copies = F.col("_mix.epochs") + F.when(_key(F.col(id_col), seed) <= F.col("_mix.last_key"), 1).otherwise(0)
    return (
        docs.join(plan, F.col(source_col).eqNullSafe(F.col("_mix.source")))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select(*[docs[c] for c in docs.columns])
    )


def _key(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(doc_id, F.lit(seed))


def _copies() -> Column:
    return F.col("epochs") + F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
