"""Hand-worked cases: one small shop, changed one way per case.

All rows are made up for the tests.  The watermark is 2024-03-01 00:00 UTC.
"""

from __future__ import annotations

import copy
from datetime import datetime
from decimal import Decimal

import pytest
from conftest import tables, utc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from retailflow.functions.json import json_field_text
from retailflow.operators.cleaning import normalize_columns
from retailflow.plans.catalog import product_catalog
from retailflow.plans.orders import order_lines

W = "2024-03-01 00:00:00"

BASE = {
    "shop_order": [
        (1, 1001, 1, 1, 1, "North Traders", 1, utc(2024, 2, 29, 20, 30), utc(2024, 3, 5), utc(2024, 3, 2, 23, 30),
         None, "placed"),
    ],
    "shop_customer": [(1, " Hill Stores ", "555-0100", "560001")],
    "address": [(1, "Pune ", "MH")],
    "payment_session": [(1, 1, "payu", 59000, '{"mode":"UPI"}')],
    "line_item": [(1, 10, " M ", 3, 19999)],
    "cart": [(1, '{"user_agent":"okhttp/4.9"}')],
    "loyalty_ledger": [(1, 1, 500, utc(2024, 3, 1)), (2, 1, 497, utc(2024, 3, 2))],
    "product": [(100, "ST-1", " Crew Tee ", utc(2023, 6, 1), None)],
    "product_variant": [(10, 100, "M", None)],
    "money_amount": [
        (1, 10, 18999, "inr", utc(2024, 1, 1), None, None, None),
        (2, 10, 19999, "inr", utc(2024, 2, 1), None, None, 1),
    ],
    "product_category": [(1, "men/tops/tees", "Tees")],
    "product_category_product": [(100, 1)],
}

EXPECTED_ORDER = (
    1001, datetime(2024, 2, 29, 20, 30), datetime(2024, 3, 3), None, 1, "Hill Stores", "555-0100", "ST-1", 10, 100,
    "M", 3, "North Traders", Decimal("599.97"), Decimal("599.97"), "UPI", "Pune", "MH", "560001", "android",
)
EXPECTED_PRODUCT = (
    100, "ST-1", "Crew Tee", datetime(2023, 6, 1), 10, "M", Decimal("199.99"), "men", "tops", "tees",
)


def shop(**changes):
    rows = copy.deepcopy(BASE)
    rows.update(changes)
    return rows


def set_col(table, index, value, row=0):
    rows = copy.deepcopy(BASE[table])
    r = list(rows[row])
    r[index] = value
    rows[row] = tuple(r)
    return rows


def orders_of(spark, rows, watermark=W):
    return [tuple(r) for r in order_lines(tables(spark, rows), watermark).collect()]


def products_of(spark, rows):
    return [tuple(r) for r in product_catalog(tables(spark, rows)).collect()]


def test_base_order_row(spark):
    assert orders_of(spark, shop()) == [EXPECTED_ORDER]


def test_base_product_row(spark):
    assert products_of(spark, shop()) == [EXPECTED_PRODUCT]


@pytest.mark.parametrize("status", ["not placed", "payment pending", None])
def test_g1_excluded_statuses(spark, status):
    assert orders_of(spark, shop(shop_order=set_col("shop_order", 11, status))) == []


def test_g1_other_spellings_qualify(spark):
    assert len(orders_of(spark, shop(shop_order=set_col("shop_order", 11, "NOT PLACED")))) == 1


@pytest.mark.parametrize(
    "sessions", [[(1, 1, "manual", 59000, '{"mode":"UPI"}')], [(1, 1, "PayU", 59000, "{}")], []]
)
def test_g2_no_payu_session(spark, sessions):
    assert orders_of(spark, shop(payment_session=sessions)) == []


@pytest.mark.parametrize("customers", [[(1, "Hill", "555", "888888")], [(1, "Hill", "555", None)], []])
def test_g3_test_or_missing_customer(spark, customers):
    assert orders_of(spark, shop(shop_customer=customers)) == []


def test_g4_padded_test_pincode_kept_untrimmed(spark):
    rows = orders_of(spark, shop(shop_customer=[(1, " Hill Stores ", "555-0100", " 888888")]))
    assert [r[18] for r in rows] == [" 888888"]


def test_g5_watermark_is_strict(spark):
    assert orders_of(spark, shop(), watermark="2024-03-05 00:00:00") == []


def test_g6_missing_lookups(spark):
    rows = orders_of(spark, shop(address=[], cart=[], shop_order=set_col("shop_order", 5, None)))
    (row,) = rows
    assert (row[12], row[16], row[17], row[19]) == (None, None, None, "web")


@pytest.mark.parametrize(
    "agent, platform",
    [("OkHttp/3", "android"), ("iPhone", "iphone"), ("Mozilla/5.0 (iPhone)", "web"), (" okhttp/4.9", "web")],
)
def test_g7_platform(spark, agent, platform):
    rows = orders_of(spark, shop(cart=[(1, '{"user_agent":"%s"}' % agent)]))
    assert rows[0][19] == platform


@pytest.mark.parametrize(
    "ledger, amount, total",
    [([], 59000, "590.00"), (BASE["loyalty_ledger"], None, "9.97"), ([], None, "0.00")],
)
def test_g8_total_amount(spark, ledger, amount, total):
    sessions = [(1, 1, "payu", amount, '{"mode":"UPI"}')]
    rows = orders_of(spark, shop(loyalty_ledger=ledger, payment_session=sessions))
    assert rows[0][14] == Decimal(total)


@pytest.mark.parametrize("data", ["{}", '{"mode":null}', "{mode:UPI}", None])
def test_g9_missing_mode(spark, data):
    rows = orders_of(spark, shop(payment_session=[(1, 1, "payu", 59000, data)]))
    assert rows[0][15] is None


@pytest.mark.parametrize(
    "data, mode",
    [
        ('{"mode":1.50,"a":{"mode":1.5}}', "1.50"),
        ('{"mode":{"b": 1, "a": 1.50}}', '{"b": 1, "a": 1.50}'),
        ('{"mode":"a"},{"mode":"b"}', None),
        ('{"mode":"UPI"} trailing', None),
        (r' { "a" : "x,\"mode\":9}", "mode" : [ 1.0, {"mode": 2.00} , "],}" ] , "z":1}', '[ 1.0, {"mode": 2.00} , "],}" ]'),
        ('{"a":{"mode":1.0},"mode": -1.0E+2 }', "-1.0E+2"),
        ('{"a":{"mode":1.0}}', None),
        ('{"mode":true}', "true"),
        (r'{"mode":" D\u0041\n"}', " DA\n"),
        ('{"b":"' + r"\"x" * 20_000 + '","mode":2.50}', "2.50"),
    ],
)
def test_json_fields_keep_their_text(spark, data, mode):
    assert spark.createDataFrame([(data,)], "t string").select(json_field_text(F.col("t"), "mode")).first()[0] == mode


def test_g9_numeric_mode_keeps_its_text(spark):
    rows = orders_of(spark, shop(payment_session=[(1, 1, "payu", 59000, '{"mode":1.50}')]))
    assert rows[0][15] == "1.50"


def test_g10_repeated_line_keeps_greatest_quantity(spark):
    lines = BASE["line_item"] + [(1, 10, " M ", 5, 19999)]
    (row,) = orders_of(spark, shop(line_item=lines))
    assert (row[11], row[13]) == (5, Decimal("999.95"))


def test_g11_order_without_lines_has_null_variant(spark):
    (row,) = orders_of(spark, shop(line_item=[]))
    assert row[8] is None and row[9] is None and row[13] is None


def test_g12_unit_price_out_of_range_fails(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        orders_of(spark, shop(line_item=[(1, 10, "M", 3, 100_000_000)]))


def test_g13_amount_out_of_range_fails(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        orders_of(spark, shop(line_item=[(1, 10, "M", 2000, 50_000_000)]))


@pytest.mark.parametrize("city, cleaned", [(" nan ", None), ("None", None), ("  ", None), ("　Pune\t", "Pune"),
                                           ("NaN", "NaN"), ("null", "null")])
def test_g14_text_cleaning(spark, city, cleaned):
    rows = orders_of(spark, shop(address=[(1, city, "MH")]))
    assert rows[0][16] == cleaned


@pytest.mark.parametrize("table, index", [("product", 4), ("product_variant", 3)])
def test_g15_soft_deleted_catalogue_rows(spark, table, index):
    rows = shop(**{table: set_col(table, index, utc(2024, 1, 1))})
    assert products_of(spark, rows) == []
    assert orders_of(spark, rows) == [EXPECTED_ORDER]


@pytest.mark.parametrize(
    "extra",
    [(3, 10, 500, "inr", utc(2024, 2, 15), 7, None, None), (3, 10, 500, "inr", utc(2024, 2, 15), None, 7, None),
     (3, 10, 500, "inr", utc(2024, 2, 15), None, None, 10)],
)
def test_g16_non_base_prices_ignored(spark, extra):
    (row,) = products_of(spark, shop(money_amount=BASE["money_amount"] + [extra]))
    assert row[6] == Decimal("199.99")


def test_g17_undated_price_wins(spark):
    prices = BASE["money_amount"] + [(3, 10, 500, "inr", None, None, None, None)]
    assert products_of(spark, shop(money_amount=prices))[0][6] == Decimal("5.00")


def test_g18_currency_is_ignored(spark):
    prices = BASE["money_amount"] + [(3, 10, 250, "usd", utc(2024, 2, 20), None, None, None)]
    assert products_of(spark, shop(money_amount=prices))[0][6] == Decimal("2.50")


def test_g18_ties_go_to_greater_amount(spark):
    prices = BASE["money_amount"] + [(3, 10, 25000, "inr", utc(2024, 2, 1), None, None, None)]
    assert products_of(spark, shop(money_amount=prices))[0][6] == Decimal("250.00")


def test_g19_no_prices_no_categories(spark):
    (row,) = products_of(spark, shop(money_amount=[], product_category_product=[]))
    assert row[6:] == (None, None, None, None)


def test_g20_levels_maximised_independently(spark):
    cats = BASE["product_category"] + [(2, "women/bottoms", "Bottoms")]
    links = BASE["product_category_product"] + [(100, 2)]
    (row,) = products_of(spark, shop(product_category=cats, product_category_product=links))
    assert row[7:] == ("women", "tops", "tees")


def test_g21_short_path_levels_are_null_after_cleaning(spark):
    (row,) = products_of(spark, shop(product_category=[(1, "men", "Men")]))
    assert row[7:] == ("men", None, None)


def test_g22_column_names_normalised(spark):
    df = spark.createDataFrame([(1, 2)], "` Order ID ` int, `a  b` int")
    assert normalize_columns(df).columns == ["order_id", "a__b"]


def test_law_result_independent_of_partitioning(spark):
    lines = [(1, 10, " M ", q, 19999) for q in (3, 5, 5, None, 1)] + [(1, None, "x", 1, 1), (1, 99, "y", 2, 2)]
    rows = shop(line_item=lines)
    src = tables(spark, rows)
    one = sorted(map(tuple, order_lines(src, W).collect()), key=str)
    shuffled = src.replace(line_item=src.line_item.repartition(7).orderBy("quantity"))
    other = sorted(map(tuple, order_lines(shuffled, W).collect()), key=str)
    assert one == other
    keys = [(r[0], r[8]) for r in one]
    assert len(keys) == len(set(keys))


def test_range_checks_cover_lines_that_a_better_line_replaces(spark):
    lines = [(1, 10, "M", 3, 19999), (1, 10, "M", 1, 10**8)]
    with pytest.raises((PySparkException, Py4JJavaError), match="unit_price out of range"):
        orders_of(spark, shop(line_item=lines))
    # Lines of orders that do not enter the fact are not checked.
    assert orders_of(spark, shop(line_item=lines, payment_session=[])) == []


def test_best_session_meets_best_line_and_source_rows_count_all(spark):
    sessions = [(1, 1, "payu", 100, '{"mode":"UPI"}'), (2, 1, "payu", 900, '{"mode":"CC"}')]
    lines = [(1, 10, "L", 2, 100), (1, 10, "M", 2, 100), (1, 99, "S", 1, 100), (1, None, "S", 5, 100)]
    facts = order_lines(
        tables(spark, shop(payment_session=sessions, line_item=lines, loyalty_ledger=[])), W, keep_source_rows=True
    )
    got = facts.select("variant_id", "size", "quantity", "total_amount", "mode", "source_rows").collect()
    assert sorted(map(tuple, got), key=str) == [
        (10, "M", 2, Decimal("9.00"), "CC", 4),
        (None, "S", 5, Decimal("9.00"), "CC", 4),
    ]
