"""Keeping one row per key.

``keep_first`` ranks the rows of each key by an explicit order and keeps the
first.  It is a ``row_number() == 1`` filter over a window, which Spark
plans with a ``WindowGroupLimit`` on both sides of the shuffle: each task
keeps only its best row per key before exchanging, so a key held by many
rows costs one row of shuffle per task, not all of them.  NULL key values
compare equal, as in a GROUP BY.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"

# Sort directions accepted in an order spec.
_DIRECTIONS = {
    "asc": lambda c: c.asc_nulls_first(),
    "asc_nulls_first": lambda c: c.asc_nulls_first(),
    "asc_nulls_last": lambda c: c.asc_nulls_last(),
    "desc": lambda c: c.desc_nulls_last(),
    "desc_nulls_last": lambda c: c.desc_nulls_last(),
    "desc_nulls_first": lambda c: c.desc_nulls_first(),
}


def order_columns(order: Sequence[tuple[str, str]]) -> list[Column]:
    """``[(column, direction), ...]`` as sort expressions."""
    return [_DIRECTIONS[direction](F.col(f"`{name}`")) for name, direction in order]


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    break_ties: bool = True,
) -> DataFrame:
    """One row per ``keys``: the first row under ``order``.

    ``order`` is a list of ``(column, direction)`` pairs, direction one of
    ``asc``, ``asc_nulls_last``, ``desc`` (NULLs last) or ``desc_nulls_first``.
    With ``break_ties`` every other column is appended to the order
    (descending, NULLs last), so two rows tie only when they are identical
    and the survivor does not depend on input order or partitioning.
    """
    ordered = {name for name, _ in order} | set(keys)
    full_order = list(order)
    if break_ties:
        full_order += [(name, "desc") for name in df.columns if name not in ordered]
    window = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order_columns(full_order))
    ranked = df.select("*", F.row_number().over(window).alias(_RANK))
    return ranked.filter(F.col(_RANK) == 1).select(*[F.col(f"`{c}`") for c in df.columns])
