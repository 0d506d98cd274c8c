"""Hand-worked cases for prices, demand, duplicate accounts and the change feed.  All rows are made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from conftest import tables, utc
from test_golden import shop
from retailflow.plans.prices import catalog_price_outliers, price_at_order_time
from retailflow.plans.retailers import duplicate_retailers
from retailflow.schemas import ORDER_CHANGE_SCHEMA
from retailflow.sync import run_all_syncs


def test_price_outliers_equal_a_comparison_of_all_pairs(spark):
    prices = {1: [100, 100, 2000, 2001, 5], 2: [7, 140], 3: [7, 139], 4: [9], 5: [0, 0, 3, 3, 60], 6: [1, 1, 1, 1]}
    rows = [(p, 10 * p + i, Decimal(v)) for p, values in prices.items() for i, v in enumerate(values)]
    expected = set()
    for p, v, price in rows:
        others = [q for o, w, q in rows if o == p and w != v]
        far = sum(q != price and max(q, price) >= 20 * min(q, price) for q in others)
        if 2 * far > len(others):
            expected.add((p, v, price, len(others), far))
    catalog = spark.createDataFrame(rows + [(1, 99, None)], "product_id long, variant_id long, price decimal(19,2)")
    assert {tuple(r) for r in catalog_price_outliers(catalog).collect()} == expected
    assert {v for _, v, *_ in expected} >= {20, 21}


def test_price_in_force_counts_from_its_very_moment(spark):
    src = tables(spark, shop())
    facts = spark.createDataFrame(
        [(1, 10, datetime(2024, 2, 1), 3, Decimal("599.98")), (2, 10, datetime(2024, 1, 31, 23), 1, None),
         (3, 10, datetime(2023, 1, 1), 1, Decimal(5))],
        "order_id long, variant_id long, order_date timestamp_ntz, quantity long, line_item_amount decimal(11,2)",
    )
    got = {r["order_id"]: (r["list_price"], r["difference"]) for r in price_at_order_time(src, facts).collect()}
    assert got == {1: (Decimal("199.99"), Decimal("0.01")), 2: (Decimal("189.99"), None), 3: (None, None)}


def test_accounts_are_linked_through_others(spark):
    accounts = [
        (5, "Hill Stores", "+91 98765-43210", "560001"), (3, "Other", "9876543210", None),
        (9, " hill STORES ", None, "560001"), (4, "Hill Stores", "43210", "560002"), (2, "Lone", "43210", None),
        (1, "Test", "9876543210", "888888"), (7, "nan", None, "560001"), (8, "nan", None, "560001"),
    ]
    got = {tuple(r) for r in duplicate_retailers(tables(spark, {"shop_customer": accounts})).collect()}
    assert got == {(3, 3, 3), (5, 3, 3), (9, 3, 3)}


def _feed(spark, *order_ids):
    rows = [(i, o - 1000, o, None, "upsert", utc(2024, 3, 5), utc(2024, 3, 6)) for i, o in enumerate(order_ids)]
    return spark.createDataFrame(rows, ORDER_CHANGE_SCHEMA)
