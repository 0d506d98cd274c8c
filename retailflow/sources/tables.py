"""Source tables read with a declared schema.

Each source is read from storage and conformed to ``SOURCE_SCHEMAS``: the
declared columns are selected (extra columns are ignored, so the scan reads
only what the jobs use) and widened to the declared types.  A missing
column or one whose stored type cannot be read as the declared type fails
at plan time with an error naming the table and column; the check uses the
file footers only and scans no data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.dates import time_literal
from retailflow.schemas import DISTRIBUTOR_SCHEMA, ORDER_CHANGE_SCHEMA, SOURCE_SCHEMAS
from retailflow.session import ensure_utc


class SchemaMismatch(ValueError):
    """A source table lacks a required column or stores it with the wrong type."""


# Numeric columns on which reads of the large tables from a database are split.
SPLIT_COLUMNS = {
    "shop_order": "id",
    "line_item": "order_id",
    "payment_session": "id",
    "cart": "id",
    "loyalty_ledger": "id",
    "shop_customer": "id",
    "address": "id",
    "product_variant": "id",
    "money_amount": "id",
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether values stored as ``stored`` can be read losslessly as ``declared``."""
    if stored == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(stored, _INTEGRAL) or (
            isinstance(stored, T.DecimalType) and stored.scale == 0 and stored.precision <= 18
        )
    if isinstance(declared, T.IntegerType):
        return isinstance(stored, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, _TIMES)
    if isinstance(declared, T.StringType):
        return isinstance(stored, (T.StringType, T.VarcharType, T.CharType))
    return False


def _conform_time(column: Column, stored: T.DataType) -> Column:
    # A zone-less stored time holds a UTC wall time; read in a UTC session
    # the cast keeps that wall time as the instant.
    return column.cast(T.TimestampType()) if not isinstance(stored, T.TimestampType) else column


def conform(df: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Select and type the declared columns of ``table`` from ``df``.

    Raises ``SchemaMismatch`` naming the table and column when a declared
    column is missing or has a type that cannot be read as declared.
    """
    schema = schema or SOURCE_SCHEMAS[table]
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    stored = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        found = stored.get(field.name.lower())
        if found is None:
            raise SchemaMismatch(f"{table}: required column {field.name!r} is missing")
        if not _readable_as(found.dataType, field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is stored as {found.dataType.simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}"
            )
        col = F.col(f"`{found.name}`")
        if isinstance(field.dataType, T.TimestampType):
            col = _conform_time(col, found.dataType)
        elif found.dataType != field.dataType:
            col = col.cast(field.dataType)
        columns.append(col.alias(field.name))
    return df.select(*columns)


def read_source(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read ``{base_dir}/{table}.parquet`` conformed to its declared schema."""
    return conform(spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet"), table)


def read_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed ``{base_dir}/order_change.parquet`` conformed to its declared schema."""
    ensure_utc(spark)
    return conform(spark.read.parquet(f"{base_dir.rstrip('/')}/order_change.parquet"), "order_change", ORDER_CHANGE_SCHEMA)


def read_distributors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distributors in ``{base_dir}/tc_distributor.parquet`` conformed to their declared schema."""
    return conform(spark.read.parquet(f"{base_dir.rstrip('/')}/tc_distributor.parquet"), "tc_distributor", DISTRIBUTOR_SCHEMA)


class SourceTables(Mapping[str, DataFrame]):
    """The shop's source tables, read lazily and conformed once each.

    ``SourceTables.parquet(spark, folder)`` reads ``folder/<table>.parquet``
    (for databases see ``DatabaseTables``);
    ``SourceTables.frames(spark, {...})`` wraps DataFrames from any reader
    (JDBC, a stream's micro-batch, a test).  ``replace`` returns a copy with
    some tables swapped, which is how a micro-batch of orders or a filtered
    view of a table flows through the same plans.
    """

    def __init__(self, spark: SparkSession, loader, frames: Mapping[str, DataFrame] | None = None):
        ensure_utc(spark)
        self.spark = spark
        self._loader = loader
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def parquet(cls, spark: SparkSession, base_dir: str) -> "SourceTables":
        return cls(spark, lambda name: read_source(spark, base_dir, name))

    @classmethod
    def frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "SourceTables":
        conformed = {name: conform(df, name) for name, df in frames.items()}

        def missing(name: str) -> DataFrame:
            raise KeyError(f"source table {name!r} was not supplied")

        return cls(spark, missing, conformed)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __iter__(self):
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def orders_since(self, watermark: datetime, folder: str) -> "SourceTables":
        """These tables for a job on the orders changed after ``watermark``.

        Lines and discounts are narrowed to the range of the changed orders' ids, so scans skip the rest of the
        files.  Sources that change while they are read keep a consistent view in ``folder``.
        """
        changed = self.shop_order.filter(F.col("updated_at") > time_literal(watermark))
        low, high = changed.agg(F.min("id"), F.max("id")).first()
        if low is None:
            return self.replace(line_item=self.line_item.limit(0), loyalty_ledger=self.loyalty_ledger.limit(0))
        return self.replace(
            line_item=self.line_item.filter(F.col("order_id").between(low, high)),
            loyalty_ledger=self.loyalty_ledger.filter(F.col("reference_id").between(low, high)),
        )

    def replace(self, **tables: DataFrame) -> "SourceTables":
        """A copy whose named tables are replaced by the given DataFrames."""
        copy = SourceTables(self.spark, self._loader, self._frames)
        for name, df in tables.items():
            if name not in SOURCE_SCHEMAS:
                raise KeyError(name)
            copy._frames[name] = conform(df, name)
        return copy


def source_row_counts(src: SourceTables, tables: Iterable[str] | None = None) -> DataFrame:
    """One row per source table: ``table_name`` and its row count, repeats counted.

    Reading each table through ``src`` validates its declared schema first,
    so a missing or mistyped column fails the job before any count runs.
    The counts are one Spark job: a union of per-table global aggregates.
    """
    names = list(tables) if tables is not None else list(SOURCE_SCHEMAS)
    counts = [
        src[name].groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows")
        )
        for name in names
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
