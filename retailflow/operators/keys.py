"""Primary-key validation and keyed upsert of DataFrames.

A keyed upsert replaces whole target rows whose key appears in the batch
and inserts the rest of the batch.  On DataFrames it is an anti-join of the
target against the batch keys, unioned with the batch: both sides shuffle
on the key once, and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """A batch has NULL or repeated key values and must not be loaded."""


def null_key_condition(keys: Sequence[str]):
    """True for rows where any key column is NULL."""
    cond = F.lit(False)
    for key in keys:
        cond = cond | F.col(f"`{key}`").isNull()
    return cond


def key_violations(df: DataFrame, keys: Sequence[str], rows: str | None = None) -> DataFrame:
    """One row per key group that has a NULL key column or more than one row.

    Groups compare NULLs as equal.  Columns: the key columns, ``rows`` (the
    group's row count) and ``problem``: ``null_key`` when a key column is
    NULL, else ``duplicate_key``.  An empty result means the keys are valid.
    If ``df`` is already counted, ``rows`` names the column with the counts.
    """
    counted = F.sum(rows) if rows else F.count(F.lit(1))
    grouped = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(counted.alias("rows"))
    has_null = null_key_condition(keys)
    return grouped.filter(has_null | (F.col("rows") > 1)).select(
        *keys,
        F.col("rows"),
        F.when(has_null, F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("problem"),
    )


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(keyed, unkeyed)``: rows with every key column set, and the rest."""
    has_null = null_key_condition(keys)
    return df.filter(~has_null), df.filter(has_null)


def assert_valid_keys(df: DataFrame, keys: Sequence[str], what: str = "batch") -> None:
    """Raise ``KeyViolation`` if ``df`` has a NULL or repeated key."""
    bad = key_violations(df, keys)
    sample = bad.limit(5).collect()
    if sample:
        shown = ", ".join(
            f"{tuple(r[k] for k in keys)} {r['problem']} x{r['rows']}" for r in sample
        )
        raise KeyViolation(f"{what} violates key {tuple(keys)}: {shown}")


def conform_batch(batch: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """The batch with the target's columns in order; missing columns become NULL.

    A batch column the target lacks is an error: it would be dropped silently.
    """
    extra = [c for c in batch.columns if c not in target_columns]
    if extra:
        raise ValueError(f"batch has columns the target lacks: {extra}")
    return batch.select(
        *[F.col(f"`{c}`") if c in batch.columns else F.lit(None).alias(c) for c in target_columns]
    )


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    Matched rows are replaced whole.  The batch is conformed to the target's
    columns first (missing columns NULL, extra columns an error) and its
    column types are cast to the target's.  The batch must already have
    valid keys (``assert_valid_keys``).
    """
    aligned = conform_batch(batch, target.columns)
    types = {f.name: f.dataType for f in target.schema.fields}
    aligned = aligned.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in target.columns])
    batch_keys = aligned.select(*keys)
    survivors = target.join(batch_keys, on=list(keys), how="left_anti")
    return survivors.unionByName(aligned)


def replaced_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows that an upsert of ``batch`` replaces."""
    return target.join(batch.select(*keys), on=list(keys), how="left_semi")
