"""The sync log: one row per run of a table's load.

Runs are appended, never updated, so a failed run cannot erase the record of
the last success.  A table's status is its latest run; the orders watermark
is the ``last_sync_at`` of the latest *successful* orders run.  The log is
tiny (one row per run) and partitioned by table, so reading one table's
runs is a small, pruned scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.schemas import SYNC_LOG_SCHEMA, SYNC_STATUS_COLUMNS
from retailflow.sinks.files import as_utc_naive, read_parquet_or_none
from retailflow.session import new_run_id, utc_now

DEFAULT_WATERMARK = datetime(2000, 1, 1, 0, 0, 0)
SUCCESS = "success"
FAILED = "failed"


@dataclass(frozen=True)
class SyncRecord:
    """One run of one table's load."""

    table_name: str
    last_sync_at: datetime | None
    rows_synced: int
    status: str
    error: str | None
    run_at: datetime
    run_id: str


class SyncLog:
    """An append-only Parquet log of sync runs at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def runs(self) -> DataFrame:
        """Every recorded run; an empty frame before the first."""
        df = read_parquet_or_none(self.spark, self.path, SYNC_LOG_SCHEMA)
        return df if df is not None else self.spark.createDataFrame([], SYNC_LOG_SCHEMA)

    def ensure(self) -> None:
        """Create the log folder with its declared schema if absent."""
        if read_parquet_or_none(self.spark, self.path, SYNC_LOG_SCHEMA) is None:
            empty = self.spark.createDataFrame([], SYNC_LOG_SCHEMA).coalesce(1)
            empty.write.mode("append").partitionBy("table_name").parquet(self.path)

    def record(
        self,
        table_name: str,
        rows_synced: int,
        status: str,
        error: str | None = None,
        last_sync_at: datetime | None = None,
        run_at: datetime | None = None,
        run_id: str | None = None,
    ) -> SyncRecord:
        """Append one run and return it."""
        rec = SyncRecord(
            table_name=table_name,
            last_sync_at=as_utc_naive(last_sync_at),
            rows_synced=int(rows_synced),
            status=status,
            error=error,
            run_at=as_utc_naive(run_at) or utc_now(),
            run_id=run_id or new_run_id(),
        )
        row = [(rec.table_name, rec.last_sync_at, rec.rows_synced, rec.status, rec.error, rec.run_at, rec.run_id)]
        self._append(self.spark.createDataFrame(row, SYNC_LOG_SCHEMA).coalesce(1))
        return rec

    def _append(self, run: DataFrame) -> None:
        # Partitioned by table, so reading one table's runs prunes the others.
        run.write.mode("append").partitionBy("table_name").parquet(self.path)

    def status(self) -> DataFrame:
        """The latest run per table: table_name, last_sync_at, rows_synced, status, error."""
        latest = Window.partitionBy("table_name").orderBy(F.col("run_at").desc(), F.col("run_id").desc())
        return (
            self.runs()
            .withColumn("__rank", F.row_number().over(latest))
            .filter(F.col("__rank") == 1)
            .select(*SYNC_STATUS_COLUMNS)
        )

    def watermark(self, table_name: str = "orders", default: datetime = DEFAULT_WATERMARK) -> datetime:
        """``last_sync_at`` of the latest successful run of ``table_name``, else ``default``.

        A failed run after a success does not move it.  A log that does not
        exist yet yields the default; any other error reading it propagates.
        """
        row = (
            self.runs()
            .filter(
                (F.col("table_name") == table_name)
                & (F.col("status") == SUCCESS)
                & F.col("last_sync_at").isNotNull()
            )
            .orderBy(F.col("run_at").desc(), F.col("run_id").desc())
            .select("last_sync_at")
            .limit(1)
            .collect()
        )
        return row[0]["last_sync_at"] if row else default

    def watermark_frame(self, table_name: str = "orders", default: datetime = DEFAULT_WATERMARK) -> DataFrame:
        """The watermark as a one-row DataFrame with column ``last_sync_at``."""
        value = self.watermark(table_name, default)
        return self.spark.createDataFrame([(value,)], "last_sync_at timestamp_ntz")
