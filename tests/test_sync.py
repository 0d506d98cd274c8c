"""Stateful runs: the orders sync, the catalogue refresh, the stream and JDBC.

Rows are made up for the tests; each test works in its own warehouse folder
below the session's checkpoint folder.
"""

from __future__ import annotations

import copy
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from conftest import tables, utc
from pyspark.sql import functions as F
from test_golden import BASE, EXPECTED_ORDER

from retailflow.operators.keys import KeyViolation
from retailflow.plans.orders import order_lines
from retailflow.schemas import ORDERS_SCHEMA
from retailflow.session import scratch_path
from retailflow.sources import SourceTables
from retailflow.sinks.files import VersionedTable
from retailflow.sync import Warehouse, backfill_orders, refresh_products, run_all_syncs, sync_orders, upsert_orders


def warehouse(spark):
    return Warehouse(spark, scratch_path(spark, "test-warehouse"))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def with_order(**fields):
    rows = copy.deepcopy(BASE)
    order = list(rows["shop_order"][0])
    index = {"updated_at": 8, "customer_id": 2}
    for key, value in fields.items():
        order[index[key]] = value
    rows["shop_order"] = [tuple(order)]
    return rows


def test_r1_first_run_loads_and_logs(spark):
    wh = warehouse(spark)
    result = sync_orders(tables(spark, BASE), wh)
    assert (result.status, result.rows_synced) == ("success", 1)
    assert result.last_sync_at == datetime(2024, 3, 5)
    assert rows_of(wh.orders.read()) == [EXPECTED_ORDER]


def test_r2_unchanged_run_leaves_target_and_keeps_watermark(spark):
    wh = warehouse(spark)
    src = tables(spark, BASE)
    sync_orders(src, wh)
    version = wh.orders.version()
    second = sync_orders(src, wh)
    assert (second.status, second.rows_synced) == ("success", 0)
    assert wh.orders.version() == version
    assert wh.log.watermark("orders") == datetime(2024, 3, 5)


def test_r3_r4_changed_line_replaced_and_new_variant_added(spark):
    wh = warehouse(spark)
    sync_orders(tables(spark, BASE), wh)
    changed = with_order(updated_at=utc(2024, 3, 6))
    changed["line_item"] = [(1, 10, " M ", 4, 19999), (1, 11, "L", 1, 100)]
    changed["product_variant"] = BASE["product_variant"] + [(11, 100, "L", None)]
    result = sync_orders(tables(spark, changed), wh)
    assert result.metrics["rows_replaced"] == 1
    target = {(r["order_id"], r["variant_id"]): r for r in wh.orders.read().collect()}
    assert set(target) == {(1001, 10), (1001, 11)}
    assert target[(1001, 10)]["line_item_amount"] == Decimal("799.96")


def test_r5_untouched_order_keeps_old_values(spark):
    wh = warehouse(spark)
    sync_orders(tables(spark, BASE), wh)
    renamed = copy.deepcopy(BASE)
    renamed["shop_customer"] = [(1, "New Name", "555-0100", "560001")]
    sync_orders(tables(spark, renamed), wh)
    assert wh.orders.read().collect()[0]["retailer_name"] == "Hill Stores"


def test_r6_r7_failed_orders_run_recorded_products_still_refresh_then_resume(spark):
    wh = warehouse(spark)
    sync_orders(tables(spark, BASE), wh)
    broken = with_order(updated_at=utc(2024, 3, 6))
    broken["line_item"] = []  # an order without lines has no variant key
    status = {r["table_name"]: r for r in run_all_syncs(tables(spark, broken), wh).collect()}
    assert status["orders"]["status"] == "failed" and status["orders"]["rows_synced"] == 0
    assert status["orders"]["error"]
    assert status["products"]["status"] == "success" and status["products"]["rows_synced"] == 1
    assert rows_of(wh.orders.read()) == [EXPECTED_ORDER]
    # The failure did not move the watermark: the next run resumes from the last success.
    assert wh.log.watermark("orders") == datetime(2024, 3, 5)


def test_null_keys_set_aside_to_quarantine(spark):
    wh = warehouse(spark)
    rows = copy.deepcopy(BASE)
    rows["line_item"] = BASE["line_item"] + [(1, None, "X", 1, 1), (1, 999, "Y", 1, 1)]
    result = sync_orders(tables(spark, rows), wh, set_aside=True)
    assert result.metrics["rows_set_aside"] == 1
    assert wh.quarantine().count() == 1
    assert rows_of(wh.orders.read()) == [EXPECTED_ORDER]


def test_null_keys_fail_without_set_aside(spark):
    wh = warehouse(spark)
    rows = copy.deepcopy(BASE)
    rows["line_item"] = []
    with pytest.raises(KeyViolation):
        sync_orders(tables(spark, rows), wh, raise_errors=True)
    assert wh.orders.read().count() == 0


def test_r8_empty_catalogue_replaces_products(spark):
    wh = warehouse(spark)
    refresh_products(tables(spark, BASE), wh)
    assert wh.products.read().count() == 1
    empty = copy.deepcopy(BASE)
    empty["product"] = []
    result = refresh_products(tables(spark, empty), wh)
    assert (result.status, result.rows_synced) == ("success", 0)
    assert wh.products.read().count() == 0


def test_r9_upsert_is_idempotent_and_rejects_bad_keys(spark):
    wh = warehouse(spark)
    batch = order_lines(tables(spark, BASE), "2024-03-01 00:00:00")
    upsert_orders(wh, batch)
    upsert_orders(wh, batch)
    assert rows_of(wh.orders.read()) == [EXPECTED_ORDER]
    with pytest.raises(KeyViolation):
        upsert_orders(wh, batch.unionByName(batch))
    assert rows_of(wh.orders.read()) == [EXPECTED_ORDER]


def test_backfill_reloads_from_start(spark):
    wh = warehouse(spark)
    src = tables(spark, BASE)
    sync_orders(src, wh)
    result = backfill_orders(src, wh, datetime(1990, 1, 1))
    assert result.rows_synced == 1 and result.metrics["rows_replaced"] == 1
    assert rows_of(wh.orders.read()) == [EXPECTED_ORDER]


def order_line(order_id, variant_id, quantity):
    values = dict(zip(ORDERS_SCHEMA.fieldNames(), EXPECTED_ORDER))
    return tuple((values | {"order_id": order_id, "variant_id": variant_id, "quantity": quantity}).values())


def test_upsert_reads_and_rewrites_only_the_partitions_of_its_keys(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-warehouse"), orders_per_partition=10)
    upsert_orders(wh, spark.createDataFrame([order_line(i, 10, 1) for i in (1, 9, 12, 25, 31)], ORDERS_SCHEMA))
    before = wh.orders._manifest()[1]
    read = []
    whole_read, wh.orders.read = wh.orders.read, lambda partitions=None: read.append(partitions) or whole_read(partitions)
    assert upsert_orders(wh, spark.createDataFrame([order_line(12, 10, 5), order_line(14, 11, 2), order_line(45, 1, 3)], ORDERS_SCHEMA)) == 1
    after = wh.orders._manifest()[1]
    assert read == [["orders-000000000001", "orders-000000000004"]]
    assert [p for p in before if after[p] != before[p]] == ["orders-000000000001"] and len(after) == len(before) + 1
    got = sorted((r["order_id"], r["variant_id"], r["quantity"]) for r in whole_read().collect())
    assert got == [(1, 10, 1), (9, 10, 1), (12, 10, 5), (14, 11, 2), (25, 10, 1), (31, 10, 1), (45, 1, 3)]


def test_a_target_written_by_month_is_taken_over(spark):
    wh = warehouse(spark)
    by_month = VersionedTable(spark, wh.orders.path, ORDERS_SCHEMA, partition=lambda: F.date_format("order_date", "yyyy-MM"))
    by_month.write(spark.createDataFrame([order_line(1, 10, 1), order_line(2, 10, 1)], ORDERS_SCHEMA))
    upsert_orders(wh, spark.createDataFrame([order_line(2, 10, 5)], ORDERS_SCHEMA))
    assert sorted((r["order_id"], r["quantity"]) for r in wh.orders.read().collect()) == [(1, 1), (2, 5)]
    assert wh.orders.partitions() == ["orders-000000000000"]


def test_an_increment_reads_the_range_of_its_orders(spark, tmp_path, data_dir):
    parquet = SourceTables.parquet(spark, f"{data_dir}/sf0.001")
    newest = parquet.shop_order.agg(F.max("updated_at").cast("timestamp_ntz")).first()[0]
    narrowed = parquet.orders_since(newest - timedelta(days=1), str(tmp_path))
    for table, key in (("line_item", "order_id"), ("loyalty_ledger", "reference_id")):
        plan = narrowed[table]._jdf.queryExecution().executedPlan().toString()
        assert f"PushedFilters: [IsNotNull({key}), GreaterThanOrEqual({key}," in plan
    since = newest - timedelta(days=1)
    assert rows_of(order_lines(narrowed, since)) == rows_of(order_lines(parquet, since)) != []
    assert order_lines(parquet.orders_since(newest, str(tmp_path)), newest).count() == 0


def test_a_lookback_loads_orders_that_became_visible_late(spark):
    late = list(BASE["shop_order"][0])
    late[0], late[1], late[8] = 2, 1002, utc(2024, 3, 3)
    first, both = tables(spark, BASE), tables(spark, BASE | {"shop_order": [*BASE["shop_order"], tuple(late)], "line_item": [*BASE["line_item"], (2, 10, "M", 1, 100), (2, None, "M", 1, 100)]})
    for days, expected in ((0, {1001}), (1, {1001}), (3, {1001, 1002})):
        wh = warehouse(spark)
        for src in (first, both, both):
            sync_orders(src, wh, set_aside=True, raise_errors=True, lookback=timedelta(days=days))
            assert wh.log.watermark("orders") == datetime(2024, 3, 5)
        assert {r["order_id"] for r in wh.orders.read().collect()} == expected
        assert wh.quarantine().count() == len(expected) - 1


def test_an_upsert_shuffles_the_target_once(spark):
    table = warehouse(spark).orders
    both = spark.createDataFrame([order_line(1, 10, 1), order_line(2, 10, 1)], ORDERS_SCHEMA).withColumn("__added", F.col("order_id") == 2)
    plan = table._ranged(both, ["order_id", "variant_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
