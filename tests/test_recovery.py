"""Runs that stop midway, retries and repeated versions; all rows are made up for the tests."""

from __future__ import annotations

import copy
from datetime import datetime
from pathlib import Path

import pytest
from conftest import tables, utc
from test_golden import BASE, EXPECTED_ORDER
from test_sync import rows_of, warehouse, with_order
from retailflow.plans.orders import order_lines
from retailflow.sync import backfill_orders, sync_orders


def unkeyed():
    rows = copy.deepcopy(BASE)
    rows["line_item"] = BASE["line_item"] + [(1, None, "X", 1, 1)]
    return rows


def test_sync_passes_over_a_commit_that_was_stopped(spark):
    wh = warehouse(spark)
    sync_orders(tables(spark, BASE), wh, raise_errors=True)
    Path(wh.orders.path, "_commits", f"v={wh.orders.version() + 1:012d}", "_temporary").mkdir(parents=True)
    assert rows_of(wh.orders.read()) == [EXPECTED_ORDER]
    result = sync_orders(tables(spark, with_order(updated_at=utc(2024, 3, 6))), wh, raise_errors=True)
    assert result.rows_synced == 1 and wh.orders.version() == 3


def test_empty_backfill_keeps_the_watermark(spark):
    wh = warehouse(spark)
    src = tables(spark, BASE)
    sync_orders(src, wh, raise_errors=True)
    assert backfill_orders(src, wh, datetime(2025, 1, 1)).rows_synced == 0
    assert wh.log.watermark("orders") == datetime(2024, 3, 5)
