"""Window operators that stay balanced when one key holds many rows.

``previous_row`` is ``lag`` over ``PARTITION BY group ORDER BY order`` with
the work split by a coarse, order-preserving ``split`` value (for example
the day of a timestamp).  A plain window sends every row of a group to one
task, so a retailer holding a third of all orders would make one task do a
third of the work.  Here:

1. rows are shuffled once by ``(group, split)`` and ranked within it - many
   small window partitions even for a hot group;
2. each ``(group, split)`` is summarised by its last row, reading the same
   shuffle output;
3. the summaries, one row per group and split value, are ranked per group to
   find each split's predecessor - a hot group contributes only as many rows
   as it has split values;
4. the first row of every split takes its previous values from that
   predecessor via an equi-join on ``(group, split)``.

The result equals the plain window exactly, provided ``split`` never
decreases along ``order`` within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.session import checkpoint

_SPLIT = "__split"
_POS = "__pos"
_LAST = "__last"
_PREV = "__prev"


def previous_row(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    split: Column,
    carry: Sequence[str],
    prefix: str = "previous_",
    materialize: bool = True,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered by ``order`` (ascending) within ``group``; the first row
    of a group gets NULLs.  ``split`` must be non-decreasing along ``order``.
    The input is shuffled once, by ``(group, split)``; with ``materialize``
    that shuffle output is checkpointed (to the shared checkpoint folder,
    keeping its partitioning), so the window and the per-split summary read
    it without computing the input twice.  The stitched predecessors, one
    row per group and split value, join back to it.
    """
    keys = [*group, _SPLIT]
    parts = df.withColumn(_SPLIT, split).repartition(*[F.col(k) for k in keys])
    if materialize:
        parts = checkpoint(parts)

    local = Window.partitionBy(*keys).orderBy(*order)
    ranked = parts.withColumn(_POS, F.row_number().over(local))
    for c in carry:
        ranked = ranked.withColumn(prefix + c, F.lag(c).over(local))

    # The last row of each (group, split), as a struct ordered by `order`.
    last = parts.groupBy(*keys).agg(
        F.max(
            F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"c_{i}") for i, c in enumerate(carry)])
        ).alias(_LAST)
    )
    per_group = Window.partitionBy(*group).orderBy(_SPLIT)
    predecessors = last.withColumn(_PREV, F.lag(_LAST).over(per_group)).select(
        *[F.col(k).alias(f"__k_{j}") for j, k in enumerate(keys)],
        *[F.col(f"{_PREV}.c_{i}").alias(f"__from_prev_{i}") for i, _ in enumerate(carry)],
    )

    # Null-safe key equality, so a NULL group value is a group of its own.
    on = [ranked[k].eqNullSafe(predecessors[f"__k_{j}"]) for j, k in enumerate(keys)]
    joined = ranked.join(predecessors, on, "left")
    first = F.col(_POS) == 1
    return joined.select(
        *df.columns,
        *[
            F.when(first, F.col(f"__from_prev_{i}")).otherwise(F.col(prefix + c)).alias(prefix + c)
            for i, c in enumerate(carry)
        ],
    )
