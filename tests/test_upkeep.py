"""Jobs that keep details, history and totals up to date; all rows are made up for the tests."""

from __future__ import annotations

import copy
from datetime import date, datetime
from decimal import Decimal

from conftest import tables, utc
from pyspark.sql import functions as F
from test_golden import BASE
from test_sync import rows_of, warehouse

from retailflow.operators.cleaning import CleaningProfile, clean_columns
from retailflow.plans.catalog import product_catalog
from retailflow.schemas import ORDER_CHANGE_SCHEMA
from retailflow.session import scratch_path
from retailflow.streaming import SalesTotals
from retailflow.sync import CatalogHistory, sync_orders


def changed(**rows):
    return copy.deepcopy(BASE) | rows


def test_history_keeps_versions_and_repeats_change_nothing(spark):
    history = CatalogHistory(spark, scratch_path(spark, "test-history"))
    first, second, third = (datetime(2024, m, 1) for m in (1, 2, 3))
    cheap, gone = tables(spark, changed(money_amount=[(1, 10, 100, "inr", None, None, None, None)])), tables(spark, changed(product_variant=[]))
    for src, at in ((tables(spark, BASE), first), (tables(spark, BASE), second), (cheap, second), (cheap, second), (gone, third), (cheap, datetime(2024, 4, 1))):
        history.refresh(product_catalog(src), at)
    found = history.read().select("price", "valid_from", "valid_to")
    price = Decimal("1.00")
    assert rows_of(found) == [(price, second, third), (price, datetime(2024, 4, 1), None), (Decimal("199.99"), first, second)]


def test_totals_follow_changed_and_deleted_orders(spark):
    other = list(BASE["shop_order"][0])
    other[0], other[1] = 2, 1002
    both = changed(shop_order=[*BASE["shop_order"], tuple(other)], line_item=[*BASE["line_item"], (2, 10, "M", 1, 100), (2, None, "L", None, None)])
    feed = spark.createDataFrame([(i, i, 1000 + i, None, "upsert", utc(2024, 3, 5), utc(2024, 3, 5)) for i in (1, 2, 2, 3)], ORDER_CHANGE_SCHEMA)
    totals, day = SalesTotals(spark, scratch_path(spark, "test-totals")), date(2024, 2, 29)
    for _ in range(2):
        totals.apply(tables(spark, both), feed)
        assert rows_of(totals.read()) == [(day, "North Traders", 2, 3, 4, Decimal("600.97"))]
    totals.apply(tables(spark, BASE), feed.filter("order_id = 2"))
    assert rows_of(totals.read()) == [(day, "North Traders", 1, 1, 3, Decimal("599.97"))]
    totals.apply(tables(spark, changed(shop_order=[])), feed)
    assert totals.read().count() == 0


def test_float_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r["x"] for r in clean_columns(df, CleaningProfile()).select(F.col("x")).collect()] == [None, 1.5, None]
