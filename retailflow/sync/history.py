"""Every version of each catalogue variant, with the time for which it was valid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.dates import time_literal, utc_wall_time
from retailflow.schemas import PRODUCT_COLUMNS, PRODUCTS_SCHEMA
from retailflow.session import checkpoint
from retailflow.sinks.files import VersionedTable

HISTORY_SCHEMA = T.StructType(
    [*PRODUCTS_SCHEMA.fields, T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())]
)
_OPEN = "open"


def _period(valid_to: datetime) -> str:
    return f"{valid_to:%Y%m%dT%H%M%S%f}"


class CatalogHistory:
    """The history table in folder ``path``.

    The versions that are valid now lie in one partition, and those closed by
    a refresh in one of their own, so a refresh never rewrites the past.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, HISTORY_SCHEMA, partition=self._partition)

    @staticmethod
    def _partition() -> Column:
        return F.coalesce(F.date_format("valid_to", "yyyyMMdd'T'HHmmssSSSSSS"), F.lit(_OPEN))

    def read(self) -> DataFrame:
        return self.table.read()

    def refresh(self, catalog: DataFrame, at: datetime) -> None:
        """Record the catalogue as of the UTC time ``at``, which is not before that of the last refresh.

        A variant that changed or vanished has its version closed at that time; a changed or new one gets an open
        version from then on.  Repeating a refresh changes nothing.
        """
        time = utc_wall_time(time_literal(at))
        known = self.table.read([_OPEN]).select(F.col("variant_id"), F.struct(*PRODUCT_COLUMNS).alias("old"), "valid_from")
        now = catalog.select("variant_id", F.struct(*PRODUCT_COLUMNS).alias("new"))
        same = F.col("old").eqNullSafe(F.col("new"))
        versions = F.array(
            # A version that began with this very time never held.
            F.when(F.col("old").isNotNull() & (same | (F.col("valid_from") < time)), F.struct(F.col("old").alias("v"), "valid_from", F.when(~same, time).alias("valid_to"))),
            F.when(F.col("new").isNotNull() & ~same, F.struct(F.col("new").alias("v"), time.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))),
        )
        rows = known.join(now, "variant_id", "full").select(F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("r")).select("r.v.*", "r.valid_from", "r.valid_to")
        closed = _period(at)
        # Computed once; the table samples its rows before it writes them.
        self.table.replace_partitions(checkpoint(rows.unionByName(self.table.read([closed]))), [_OPEN, closed])
