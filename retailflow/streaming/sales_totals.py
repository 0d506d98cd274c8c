"""Daily sales totals per distributor, kept right from the order change feed.

The table holds what every order counts for, and the totals.  Each micro-batch
takes the orders that it names: what they counted for before leaves the
totals, and what they count for now enters them.  Both are committed together,
so repeated changes, replayed batches and restarts leave the totals right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.plans.orders import order_lines
from retailflow.schemas import SALES_TOTALS_SCHEMA
from retailflow.session import checkpoint_root, new_run_id
from retailflow.sinks.files import VersionedTable, remove_own_folder, stage
from retailflow.sources.tables import SourceTables
from retailflow.streaming.order_feed import consume_feed
from retailflow.sync.jobs import order_range

GROUP = ["day", "distributor"]
COUNTS = ["orders", "lines", "quantity", "revenue"]
_TOTALS = "totals"


def order_sales(lines: DataFrame) -> DataFrame:
    """What each order of the order-line fact counts for."""
    return lines.groupBy("order_id", F.col("order_date").cast("date").alias("day"), "distributor").agg(
        F.lit(1).cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum("line_item_amount"), F.lit(0)).cast("decimal(21,2)").alias("revenue"),
    )


class SalesTotals:
    """The totals, and what every counted order adds to them, in folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        # Rows without an order are the totals.
        self.table = VersionedTable(spark, path, SALES_TOTALS_SCHEMA, partition=lambda: F.coalesce(order_range(), F.lit(_TOTALS)))

    def read(self) -> DataFrame:
        """One row per day and distributor with orders."""
        return self.table.read([_TOTALS]).drop("order_id")

    def apply(self, src: SourceTables, changes: DataFrame) -> None:
        """Count all orders named in ``changes`` as they are now, in one commit."""
        staging = f"{checkpoint_root(self.spark)}/retailflow/staging/{new_run_id()}"
        try:
            named = stage(changes.select(F.col("display_id").alias("order_id")).distinct(), f"{staging}/orders")
            present = src.shop_order.join(named.withColumnRenamed("order_id", "display_id"), "display_id", "left_semi")
            now = stage(order_sales(order_lines(src.replace(shop_order=present))), f"{staging}/sales")
            touched = {r["p"] for r in named.select(order_range().alias("p")).distinct().collect()}
            counted = self.table.read(touched)
            before = counted.join(named, "order_id", "left_semi").select(*GROUP, *[(-F.col(c)).alias(c) for c in COUNTS])
            changed = self.read().unionByName(before).unionByName(now.drop("order_id"))
            totals = changed.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in COUNTS]).filter("orders > 0")
            rows = counted.join(named, "order_id", "left_anti").unionByName(now).unionByName(totals, allowMissingColumns=True)
            self.table.replace_partitions(rows, touched | {_TOTALS})
        finally:
            remove_own_folder(self.spark, staging)


def start_sales_totals(src: SourceTables, totals: SalesTotals, feed_path: str, checkpoint_location: str, **options) -> StreamingQuery:
    """Start keeping ``totals`` from the feed; ``options`` are those of ``consume_feed``."""
    return consume_feed(totals.spark, feed_path, checkpoint_location, lambda batch, _: totals.apply(src, batch), **options)
