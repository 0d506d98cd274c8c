"""Table cleaning profiles.

A profile names, per table, the columns to parse as numbers, the columns to
parse as times, the text columns to clean and the key to deduplicate on.
``clean_table`` applies a profile as one projection, so all the cleaning of
a table is a single pass inside whole-stage codegen; columns a profile names
but the table lacks are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.text import clean_text, normalize_column_name
from retailflow.operators.dedup import keep_first


@dataclass(frozen=True)
class CleaningProfile:
    """What cleaning does to one table."""

    numeric: dict[str, T.DataType] = field(default_factory=dict)
    times: tuple[str, ...] = ()
    text: tuple[str, ...] = ()
    dedup_keys: tuple[str, ...] = ()
    dedup_order: tuple[tuple[str, str], ...] = ()


# The order-line fact: eight text columns cleaned; one row per
# (order_id, variant_id), the survivor chosen by the greatest quantity, then
# line amount, total, size and mode, NULLs last.
ORDERS_PROFILE = CleaningProfile(
    numeric={
        "line_item_amount": T.DecimalType(11, 2),
        "total_amount": T.DecimalType(11, 2),
        "quantity": T.LongType(),
    },
    times=("order_date", "dispatch_date", "delivered_date"),
    text=("city", "province", "retailer_name", "distributor", "platform", "style", "size", "mode"),
    dedup_keys=("order_id", "variant_id"),
    dedup_order=(
        ("quantity", "desc"),
        ("line_item_amount", "desc"),
        ("total_amount", "desc"),
        ("size", "desc"),
        ("mode", "desc"),
    ),
)

# The variant catalogue: six text columns cleaned, no deduplication.
PRODUCTS_PROFILE = CleaningProfile(
    numeric={"price": T.DecimalType(19, 2)},
    times=("launch_date",),
    text=("style", "product_title", "size", "category_level_1", "category_level_2", "category_level_3"),
)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns: lower-case, strip, spaces to '_'.  Raises on a collision."""
    names = [normalize_column_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df if names == df.columns else df.toDF(*names)


def coerce_number(column: Column, target: T.DataType, source: T.DataType) -> Column:
    """Parse a number; a value that does not parse becomes NULL.

    Text goes through a wide decimal first, so '12.0' reads as the integer 12.
    A fractional value read as an integer type also becomes NULL.
    """
    if isinstance(source, T.StringType):
        trimmed = F.trim(column)
        if isinstance(target, T.DecimalType):
            return trimmed.try_cast(target)
        wide = trimmed.try_cast("decimal(38,10)")
        whole = F.when(wide == F.floor(wide), wide)
        return whole.try_cast(target)
    if isinstance(source, (T.FloatType, T.DoubleType)):
        column = F.nanvl(column, F.lit(None).cast(source))
    return column.try_cast(target)


def coerce_time(column: Column, source: T.DataType) -> Column:
    """Parse a time as a zone-less UTC wall time; bad values become NULL.

    Text with an offset is converted to UTC; text without one is read as UTC.
    The session zone must be UTC.
    """
    if isinstance(source, T.TimestampNTZType):
        return column
    if isinstance(source, T.StringType):
        return F.trim(column).try_cast("timestamp").cast("timestamp_ntz")
    return column.try_cast("timestamp").cast("timestamp_ntz")


def clean_columns(df: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Apply the profile's parsing and text cleaning in one projection."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        col = F.col(f"`{name}`")
        if name in profile.numeric:
            col = coerce_number(col, profile.numeric[name], types[name])
        elif name in profile.times:
            col = coerce_time(col, types[name])
        elif name in profile.text:
            col = clean_text(col.cast("string"))
        elif isinstance(types[name], (T.FloatType, T.DoubleType)):
            col = F.nanvl(col, F.lit(None).cast(types[name]))
        out.append(col.alias(name))
    return df.select(*out)


def clean_table(df: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Normalise names, clean per the profile, then deduplicate on its key."""
    cleaned = clean_columns(normalize_columns(df), profile)
    if profile.dedup_keys:
        missing = [k for k in profile.dedup_keys if k not in cleaned.columns]
        if missing:
            raise ValueError(f"deduplication key columns missing: {missing}")
        order = [(c, d) for c, d in profile.dedup_order if c in cleaned.columns]
        cleaned = keep_first(cleaned, profile.dedup_keys, order)
    return cleaned
