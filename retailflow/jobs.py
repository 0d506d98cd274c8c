"""Every job as ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the shop's source tables as ``<table>.parquet``.  Jobs
use their documented defaults (watermark 2000-01-01 00:00:00 UTC, zone UTC,
top 20).  The jobs that maintain targets (``sync_orders`` and friends) work
in a fresh folder below the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.

Run one from the command line, writing its result as Parquet::

    python -m retailflow.jobs order_lines --source /data/shop --output /data/out/order_lines
"""

from __future__ import annotations

import argparse
import sys

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from retailflow import sync
from retailflow.plans import catalog, changes, orders, planning, prices, quality, reports, retailers
from retailflow.session import new_run_id, scratch_path
from retailflow.sources.tables import SourceTables, read_order_changes, source_row_counts
from retailflow.streaming import start_orders_change_stream
from retailflow.sync import Warehouse


def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables.parquet(spark, source_dir)


def _facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_lines(_src(spark, source_dir))


def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.product_catalog(_src(spark, source_dir))


# Order-side building blocks and the fact.


def eligible_orders(spark, source_dir):
    return orders.eligible_orders(_src(spark, source_dir))


def excluded_orders_by_reason(spark, source_dir):
    return orders.excluded_orders(_src(spark, source_dir))


def order_platform(spark, source_dir):
    return orders.cart_platforms(_src(spark, source_dir))


def payment_session_mode(spark, source_dir):
    return orders.session_modes(_src(spark, source_dir))


def order_loyalty_discount(spark, source_dir):
    return orders.loyalty_discounts(_src(spark, source_dir))


def line_item_amounts(spark, source_dir):
    return orders.line_amounts(_src(spark, source_dir))


def order_totals(spark, source_dir):
    return orders.order_totals(_src(spark, source_dir))


def dispatch_delivery_dates(spark, source_dir):
    return orders.dispatch_delivery_dates(_src(spark, source_dir))


def extract_orders_since(spark, source_dir):
    return orders.extract_orders_since(_src(spark, source_dir))


def order_lines(spark, source_dir):
    return _facts(spark, source_dir)


def order_key_violations(spark, source_dir):
    return quality.order_key_violations(_src(spark, source_dir))


# Catalogue.


def latest_base_price(spark, source_dir):
    return catalog.latest_base_price(_src(spark, source_dir))


def category_path_split(spark, source_dir):
    return catalog.category_path_split(_src(spark, source_dir))


def product_category_levels(spark, source_dir):
    return catalog.product_category_levels(_src(spark, source_dir))


def extract_products_snapshot(spark, source_dir):
    return catalog.extract_products_snapshot(_src(spark, source_dir))


def product_catalog(spark, source_dir):
    return _catalog(spark, source_dir)


def price_tie_groups(spark, source_dir):
    return catalog.price_tie_groups(_src(spark, source_dir))


def price_change_history(spark, source_dir):
    return catalog.price_change_history(_src(spark, source_dir))


def catalog_price_coverage(spark, source_dir):
    return catalog.catalog_price_coverage(_catalog(spark, source_dir))


def orders_missing_from_catalog(spark, source_dir):
    src = _src(spark, source_dir)
    return catalog.orders_missing_from_catalog(src, orders.order_lines(src), catalog.product_catalog(src))


def catalog_price_outliers(spark, source_dir):
    return prices.catalog_price_outliers(_catalog(spark, source_dir))


def price_at_order_time(spark, source_dir):
    src = _src(spark, source_dir)
    return prices.price_at_order_time(src, orders.order_lines(src))


# Reports over the fact.


def daily_sales(spark, source_dir):
    return reports.daily_sales(_facts(spark, source_dir))


def monthly_platform_sales(spark, source_dir):
    return reports.monthly_platform_sales(_facts(spark, source_dir))


def distributor_revenue(spark, source_dir):
    return reports.distributor_revenue(_facts(spark, source_dir))


def province_city_sales(spark, source_dir):
    return reports.province_city_sales(_facts(spark, source_dir))


def top_variants_by_quantity(spark, source_dir):
    return reports.top_variants_by_quantity(_facts(spark, source_dir))


def retailer_summary(spark, source_dir):
    return reports.retailer_summary(_facts(spark, source_dir))


def category_sales(spark, source_dir):
    src = _src(spark, source_dir)
    return reports.category_sales(orders.order_lines(src), catalog.product_catalog(src))


def style_sales(spark, source_dir):
    return reports.style_sales(_facts(spark, source_dir))


def payment_mode_mix(spark, source_dir):
    return reports.payment_mode_mix(_facts(spark, source_dir))


def delivery_lead_times(spark, source_dir):
    return reports.delivery_lead_times(_facts(spark, source_dir))


def retailer_cohort_retention(spark, source_dir):
    return reports.retailer_cohort_retention(_facts(spark, source_dir))


def retailer_reorder_intervals(spark, source_dir):
    return reports.retailer_reorder_intervals(_facts(spark, source_dir))


def variant_daily_demand(spark, source_dir):
    return reports.variant_daily_demand(_facts(spark, source_dir))


def price_realization(spark, source_dir):
    src = _src(spark, source_dir)
    return reports.price_realization(orders.order_lines(src), catalog.product_catalog(src))


def approx_distinct_retailers_by_distributor(spark, source_dir):
    return reports.approx_distinct_retailers_by_distributor(_facts(spark, source_dir))


def approx_order_value_quantiles(spark, source_dir):
    return reports.approx_order_value_quantiles(_facts(spark, source_dir))


def distributor_monthly_growth(spark, source_dir):
    return reports.distributor_monthly_growth(_facts(spark, source_dir))


def product_launch_performance(spark, source_dir):
    src = _src(spark, source_dir)
    return reports.product_launch_performance(orders.order_lines(src), catalog.product_catalog(src))


def order_total_reconciliation(spark, source_dir):
    return reports.order_total_reconciliation(_facts(spark, source_dir))


def styles_ordered_together(spark, source_dir):
    return planning.styles_ordered_together(_facts(spark, source_dir))


def retailer_style_suggestions(spark, source_dir):
    return planning.retailer_style_suggestions(_facts(spark, source_dir))


def retailer_lapse_risk(spark, source_dir):
    return planning.retailer_lapse_risk(_facts(spark, source_dir))


def variant_demand_forecast(spark, source_dir):
    return planning.variant_demand_forecast(_facts(spark, source_dir))


# Data quality.


def load_source_tables(spark, source_dir):
    return source_row_counts(_src(spark, source_dir))


def dangling_line_variants(spark, source_dir):
    return quality.dangling_line_variants(_src(spark, source_dir))


def duplicate_payment_sessions(spark, source_dir):
    return quality.duplicate_payment_sessions(_src(spark, source_dir))


def repeated_line_items(spark, source_dir):
    return quality.repeated_line_items(_src(spark, source_dir))


def loyalty_monthly_activity(spark, source_dir):
    return quality.loyalty_monthly_activity(_src(spark, source_dir))


def text_cleaning_profile(spark, source_dir):
    return quality.text_cleaning_profile(orders.extract_orders_since(_src(spark, source_dir)))


def approx_top_variants(spark, source_dir):
    return quality.approx_top_variants(_src(spark, source_dir))


def payment_provider_spellings(spark, source_dir):
    return quality.payment_provider_spellings(_src(spark, source_dir))


def duplicate_retailers(spark, source_dir):
    return retailers.duplicate_retailers(_src(spark, source_dir))


def late_order_changes(spark, source_dir):
    return changes.late_order_changes(_src(spark, source_dir), read_order_changes(spark, source_dir))


# Jobs that maintain targets.  Each works in a fresh folder below the
# session's checkpoint folder, starting from no targets and an empty log,
# and returns what it wrote, read back.

DEFAULT_WATERMARK = orders.DEFAULT_WATERMARK
FULL_LOAD_START = datetime(1990, 1, 1)


def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def sync_orders(spark, source_dir):
    wh = _fresh_warehouse(spark)
    sync.sync_orders(_src(spark, source_dir), wh, set_aside=True, raise_errors=True)
    return wh.orders.read()


def quarantine_null_key_lines(spark, source_dir):
    wh = _fresh_warehouse(spark)
    sync.sync_orders(_src(spark, source_dir), wh, set_aside=True, raise_errors=True)
    return wh.quarantine().drop("run_id")


def refresh_products(spark, source_dir):
    wh = _fresh_warehouse(spark)
    sync.refresh_products(_src(spark, source_dir), wh, raise_errors=True)
    return wh.products.read()


def run_all_syncs(spark, source_dir):
    return sync.run_all_syncs(_src(spark, source_dir), _fresh_warehouse(spark))


def backfill_orders(spark, source_dir):
    src = _src(spark, source_dir)
    wh = _fresh_warehouse(spark)
    sync.sync_orders(src, wh, set_aside=True, raise_errors=True)
    sync.backfill_orders(src, wh, FULL_LOAD_START, raise_errors=True)
    return wh.orders.read()


def empty_batch_sync(spark, source_dir):
    src = _src(spark, source_dir)
    wh = _fresh_warehouse(spark)
    sync.sync_orders(src, wh, set_aside=True, raise_errors=True)
    sync.sync_orders(src, wh, set_aside=True, raise_errors=True)
    return wh.log.status().filter("table_name = 'orders'")


def read_sync_watermark(spark, source_dir):
    wh = _fresh_warehouse(spark)
    sync.sync_orders(_src(spark, source_dir), wh, set_aside=True, raise_errors=True)
    return wh.log.watermark_frame("orders")


def sync_run_metrics(spark, source_dir):
    wh = _fresh_warehouse(spark)
    result = sync.sync_orders(_src(spark, source_dir), wh, set_aside=True, raise_errors=True)
    names = ("rows_extracted", "duplicates_dropped", "rows_set_aside", "rows_replaced", "rows_loaded")
    return spark.createDataFrame(
        [tuple(int(result.metrics[n]) for n in names)], ", ".join(f"{n} bigint" for n in names)
    )


def orders_change_stream(spark, source_dir):
    wh = _fresh_warehouse(spark)
    query = start_orders_change_stream(
        _src(spark, source_dir),
        wh,
        changes_path=f"{source_dir.rstrip('/')}/shop_order.parquet*",
        checkpoint_location=scratch_path(spark, "stream-checkpoint"),
    )
    query.awaitTermination()
    return wh.orders.read()


def jdbc_orders_upsert(spark, source_dir):
    """Upsert the keyed order lines into an embedded in-memory Derby table and read it back.

    The in-memory database lives inside this JVM, so this runs only where
    the executors share the driver's process (local mode).
    """
    from retailflow.operators.keys import split_null_keys
    from retailflow.schemas import ORDERS_KEY, ORDERS_SCHEMA
    from retailflow.sinks.jdbc import jdbc_upsert

    url = f"jdbc:derby:memory:retailflow_{new_run_id().replace('-', '_')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    batch = split_null_keys(_facts(spark, source_dir), ORDERS_KEY)[0]
    jdbc_upsert(batch, url, "orders", ORDERS_KEY, props)
    back = spark.read.jdbc(url, "orders", properties=props)
    return back.select(*[back[f.name].cast(f.dataType).alias(f.name) for f in ORDERS_SCHEMA.fields])


def _job_names() -> list[str]:
    module = sys.modules[__name__]
    return sorted(
        name
        for name, value in vars(module).items()
        if callable(value) and not name.startswith("_") and getattr(value, "__module__", None) == __name__
        and name != "main"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one retailflow job and write its result as Parquet.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet source tables")
    parser.add_argument("--output", required=True, help="folder to write the result to")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"retailflow-{args.job}").getOrCreate()
    result = getattr(sys.modules[__name__], args.job)(spark, args.source)
    result.write.parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
