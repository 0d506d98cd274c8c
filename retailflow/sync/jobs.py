"""The sync jobs: incremental orders upsert and full catalogue refresh.

``sync_orders`` reads the watermark from the sync log, builds the order-line
batch changed since then, stages it once in the shared checkpoint folder
(so the emptiness check, key checks, write and new watermark all see the
same rows), sets aside or rejects rows without a full key, upserts the rest
into the orders target as a new atomic version, and records the run.  The
next watermark is the greatest ``updated_at`` of the extracted orders, not
the clock, so changes made while a run is in flight are picked up by the
next one.  A live database is read as of one moment (``DatabaseTables``).

``refresh_products`` replaces the products target with the catalogue, and
``run_all_syncs`` runs both, isolating a failure in one from the other.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators.keys import (
    KeyViolation,
    assert_valid_keys,
    conform_batch,
    null_key_condition,
    replaced_rows,
    split_null_keys,
)
from retailflow.plans.catalog import product_catalog
from retailflow.plans.orders import order_lines
from retailflow.schemas import ORDER_COLUMNS, ORDERS_KEY, ORDERS_SCHEMA, PRODUCTS_SCHEMA
from retailflow.session import checkpoint_root, ensure_utc, new_run_id, utc_now
from retailflow.sinks.files import VersionedTable, read_parquet_or_none, remove_own_folder, stage
from retailflow.sources.tables import SourceTables
from retailflow.sync.log import DEFAULT_WATERMARK, FAILED, SUCCESS, SyncLog


ORDERS_PER_PARTITION = 1_000_000
_RANGE = "orders-"


def order_range(size: int = ORDERS_PER_PARTITION) -> Column:
    """The orders target's partition: the range of ``size`` order ids that holds the order's.

    So a batch's keys name the partitions that an upsert has to read and rewrite.  New orders have the greatest
    ids, so most batches touch few of them.
    """
    return F.concat(F.lit(_RANGE), F.lpad(F.floor(F.col("order_id") / size).cast("string"), 12, "0"))


class Warehouse:
    """The target side: orders and products tables, the quarantine and the sync log.

    Layout below ``root``: ``orders/``, ``products/`` (versioned tables),
    ``orders_quarantine/`` (append-only, with the run id) and ``_sync_log/``.
    ``orders_per_partition`` has to stay the same for the life of a warehouse.
    """

    def __init__(self, spark: SparkSession, root: str, orders_per_partition: int = ORDERS_PER_PARTITION):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.orders = VersionedTable(spark, f"{self.root}/orders", ORDERS_SCHEMA, partition=partial(order_range, orders_per_partition))
        self.products = VersionedTable(spark, f"{self.root}/products", PRODUCTS_SCHEMA)
        self.quarantine_path = f"{self.root}/orders_quarantine"
        self.log = SyncLog(spark, f"{self.root}/_sync_log")

    def quarantine(self) -> DataFrame:
        """Every set-aside order line, with the run that set it aside."""
        schema = T.StructType(ORDERS_SCHEMA.fields + [T.StructField("run_id", T.StringType(), True)])
        df = read_parquet_or_none(self.spark, self.quarantine_path, schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        # A retry or a backfill sets the same rows aside again; the latest run stands for all.
        return df.groupBy(*ORDERS_SCHEMA.names).agg(F.max("run_id").alias("run_id"))

    def set_aside(self, rows: DataFrame, run_id: str) -> None:
        """Keep order lines without a full key, in a folder of the run's own.

        A run that is repeated under the same id writes its folder anew, so a
        stop while writing loses nothing and repeats nothing.
        """
        rows.withColumn("run_id", F.lit(run_id)).write.mode("overwrite").parquet(f"{self.quarantine_path}/run={run_id}")

    def upsert_orders(self, batch: DataFrame, run_id: str) -> int:
        """Upsert order lines whose keys are known to be valid; returns the rows replaced."""
        return upsert_orders(self, batch, run_id, validated=True)


@dataclass
class SyncResult:
    """What one run did."""

    table_name: str
    status: str
    rows_synced: int
    last_sync_at: datetime | None
    error: str | None = None
    run_id: str = ""
    metrics: dict[str, int] = field(default_factory=dict)


def _staging_path(spark: SparkSession, run_id: str) -> str:
    return f"{checkpoint_root(spark)}/retailflow/staging/{run_id}"


def sync_orders(
    src: SourceTables,
    warehouse: Warehouse,
    set_aside: bool = False,
    since: datetime | None = None,
    run_at: datetime | None = None,
    raise_errors: bool = False,
    lookback: timedelta = timedelta(0),
) -> SyncResult:
    """One incremental orders sync; see the module doc.

    ``since`` overrides the stored watermark (a backfill).  With a
    ``lookback`` every run also re-reads the orders changed up to that long
    before the watermark, so it loads those that became visible late, such as
    orders of a long transaction.  With
    ``set_aside`` rows whose order_id or variant_id is NULL go to the
    quarantine and the rest load; without it such a batch fails and the
    target is unchanged.  Failures are recorded in the log and returned
    (or raised with ``raise_errors``).
    """
    spark = warehouse.spark
    run_id = new_run_id()
    staging = _staging_path(spark, run_id)
    metrics: dict[str, int] = {}
    try:
        warehouse.log.ensure()
        stored = warehouse.log.watermark("orders")
        start = since if since is not None else max(stored - lookback, DEFAULT_WATERMARK)
        current = src.orders_since(start, f"{staging}/source")
        batch = stage(order_lines(current, start, keep_updated_at=True, keep_source_rows=True), f"{staging}/batch")
        stats = batch.agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("source_rows"), F.lit(0)).alias("extracted"),
            F.count(F.when(null_key_condition(ORDERS_KEY), F.lit(1))).alias("unkeyed"),
            F.max("updated_at").cast("timestamp_ntz").alias("watermark"),
        ).collect()[0]
        batch_rows, set_aside_rows = int(stats["rows"]), int(stats["unkeyed"])
        # Orders read again must not move the watermark back.
        new_watermark = max(stored, stats["watermark"] or stored)
        metrics["rows_extracted"] = int(stats["extracted"])
        metrics["duplicates_dropped"] = metrics["rows_extracted"] - batch_rows
        if batch_rows == 0:
            warehouse.orders.create_if_absent()
            metrics.update(rows_set_aside=0, rows_replaced=0, rows_loaded=0)
            rec = warehouse.log.record("orders", 0, SUCCESS, None, stored, run_at, run_id)
            return SyncResult("orders", SUCCESS, 0, rec.last_sync_at, None, run_id, metrics)

        keyed, unkeyed = split_null_keys(batch.select(*ORDER_COLUMNS), ORDERS_KEY)
        if set_aside_rows and not set_aside:
            warehouse.orders.create_if_absent()
            raise KeyViolation(f"batch has {set_aside_rows} rows with a NULL order_id or variant_id")
        # The batch holds one row per key by construction (order_lines),
        # so only NULL keys need handling here.
        if set_aside_rows:
            warehouse.set_aside(unkeyed, run_id)

        metrics["rows_set_aside"] = set_aside_rows
        metrics["rows_replaced"] = warehouse.upsert_orders(keyed, run_id)
        rows_loaded = batch_rows - set_aside_rows
        metrics["rows_loaded"] = rows_loaded
        rec = warehouse.log.record("orders", rows_loaded, SUCCESS, None, new_watermark, run_at, run_id)
        return SyncResult("orders", SUCCESS, rows_loaded, rec.last_sync_at, None, run_id, metrics)
    except Exception as error:
        if raise_errors:
            _record_failure(warehouse, "orders", error, run_at, run_id)
            raise
        rec = _record_failure(warehouse, "orders", error, run_at, run_id)
        return SyncResult("orders", FAILED, 0, None, rec.error if rec else str(error), run_id, metrics)
    finally:
        remove_own_folder(spark, staging)


def upsert_orders(warehouse: Warehouse, batch: DataFrame, run_id: str | None = None, validated: bool = False) -> int:
    """Upsert ``batch`` into the orders target by (order_id, variant_id); returns rows replaced.

    A batch with a NULL or repeated key is rejected before anything is
    written.  Matched rows are replaced whole, new keys inserted.  Only the
    target's partitions that hold the batch's order ids are read and
    rewritten.  The new version is committed at once, so readers see all of it
    or none.
    """
    if not validated:
        assert_valid_keys(batch, ORDERS_KEY, "orders batch")
    table = warehouse.orders
    if not table.exists():
        table.write(batch, run_id)
        return 0
    touched = _partitions_of(table, batch)
    target = table.read(touched)
    batch = conform_batch(batch, ORDER_COLUMNS)
    # Only the keys are shuffled to count the replaced rows, and rows that are all replaced not at all.
    replaced = replaced_rows(target, batch, ORDERS_KEY).count()
    if replaced == target.count():
        table.replace_partitions(batch, touched, run_id)
    else:
        table.upsert_partitions(target, batch, ORDERS_KEY, touched, run_id)
    return replaced


def replace_orders(warehouse: Warehouse, lines: DataFrame, order_ids: DataFrame, run_id: str | None = None) -> None:
    """Replace all rows of the orders in ``order_ids`` (column order_id) by ``lines``, in one commit.

    Orders without lines disappear from the target.  Only the partitions that
    hold one of these orders are rewritten.
    """
    table = warehouse.orders
    touched = _partitions_of(table, order_ids)
    if touched:
        kept = table.read(touched).join(order_ids, "order_id", "left_anti")
        table.replace_partitions(kept.select(*ORDER_COLUMNS).unionByName(lines.select(*ORDER_COLUMNS)), touched, run_id)


def _partitions_of(table: VersionedTable, orders: DataFrame) -> list[str]:
    """The partitions of the orders target that can hold rows of ``orders`` (column order_id).

    A target written by order month is rewritten whole by its next upsert.
    """
    named = {r["p"] for r in orders.select(table.partition_of(orders).alias("p")).distinct().collect()}
    return sorted(named | {p for p in table.partitions() if not p.startswith(_RANGE)})


def _record_failure(warehouse: Warehouse, table: str, error: Exception, run_at, run_id):
    message = f"{type(error).__name__}: {error}"
    try:
        return warehouse.log.record(table, 0, FAILED, message, None, run_at, run_id)
    except Exception:
        return None


def backfill_orders(
    src: SourceTables, warehouse: Warehouse, start: datetime, run_at: datetime | None = None, raise_errors: bool = False
) -> SyncResult:
    """Reload orders changed after ``start``, ignoring the stored watermark.

    Null-key rows are set aside; rows of the target whose key is not in the
    batch are kept.  Idempotent.
    """
    return sync_orders(src, warehouse, set_aside=True, since=start, run_at=run_at, raise_errors=raise_errors)


def refresh_products(
    src: SourceTables, warehouse: Warehouse, run_at: datetime | None = None, raise_errors: bool = False
) -> SyncResult:
    """Replace the products target with the catalogue and record the run.

    The replacement is a new committed version, written even when the
    catalogue is empty; on failure the previous version stays current.
    """
    run_id = new_run_id()
    run_at = run_at or utc_now()
    try:
        warehouse.log.ensure()
        version = warehouse.products.write(product_catalog(src), run_id)
        rows = warehouse.products.read().count()
        rec = warehouse.log.record("products", rows, SUCCESS, None, run_at, run_at, run_id)
        return SyncResult("products", SUCCESS, rows, rec.last_sync_at, None, run_id, {"version": version})
    except Exception as error:
        if raise_errors:
            _record_failure(warehouse, "products", error, run_at, run_id)
            raise
        rec = _record_failure(warehouse, "products", error, run_at, run_id)
        return SyncResult("products", FAILED, 0, None, rec.error if rec else str(error), run_id)


def run_all_syncs(src: SourceTables, warehouse: Warehouse, set_aside: bool = False) -> DataFrame:
    """Run the orders sync, then the catalogue refresh; return each table's status.

    A failure in one is recorded and the other still runs; this function
    itself does not raise for a failed load.
    """
    warehouse.log.ensure()
    sync_orders(src, warehouse, set_aside=set_aside)
    refresh_products(src, warehouse)
    return warehouse.log.status()
