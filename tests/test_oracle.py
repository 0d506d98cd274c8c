"""Every job against its reference SQL, over the small and the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, duckdb_over

from retailflow import jobs
from retailflow.plans import catalog_sql, changes_sql, orders_sql, reports_sql
from retailflow.sources import tables_sql

CASES = {
    "eligible_orders": orders_sql.ELIGIBLE_ORDERS_SQL,
    "excluded_orders_by_reason": orders_sql.EXCLUDED_ORDERS_BY_REASON_SQL,
    "order_platform": orders_sql.ORDER_PLATFORM_SQL,
    "payment_session_mode": orders_sql.PAYMENT_SESSION_MODE_SQL,
    "order_loyalty_discount": orders_sql.ORDER_LOYALTY_DISCOUNT_SQL,
    "line_item_amounts": orders_sql.LINE_ITEM_AMOUNTS_SQL,
    "order_totals": orders_sql.ORDER_TOTALS_SQL,
    "dispatch_delivery_dates": orders_sql.DISPATCH_DELIVERY_DATES_SQL,
    "extract_orders_since": orders_sql.EXTRACT_ORDERS_SINCE_SQL,
    "order_lines": orders_sql.ORDER_LINES_SQL,
    "order_key_violations": orders_sql.ORDER_KEY_VIOLATIONS_SQL,
    "late_order_changes": changes_sql.LATE_ORDER_CHANGES_SQL,
    "load_source_tables": tables_sql.SOURCE_ROW_COUNTS_SQL,
}
CASES.update(
    {
        name: getattr(catalog_sql, name.upper() + "_SQL")
        for name in (
            "latest_base_price", "category_path_split", "product_category_levels", "extract_products_snapshot",
            "product_catalog", "price_tie_groups", "price_change_history", "catalog_price_coverage",
            "orders_missing_from_catalog", "catalog_price_outliers",
        )
    }
)
CASES.update(
    {
        name: getattr(reports_sql, name.upper() + "_SQL")
        for name in (
            "daily_sales", "monthly_platform_sales", "distributor_revenue", "province_city_sales",
            "top_variants_by_quantity", "retailer_summary", "category_sales", "style_sales", "payment_mode_mix",
            "delivery_lead_times", "retailer_cohort_retention", "retailer_reorder_intervals",
            "variant_daily_demand", "price_realization", "distributor_monthly_growth",
            "product_launch_performance", "order_total_reconciliation", "dangling_line_variants",
            "duplicate_payment_sessions", "repeated_line_items", "loyalty_monthly_activity",
            "text_cleaning_profile", "approx_top_variants", "payment_provider_spellings",
            "price_at_order_time", "styles_ordered_together", "retailer_style_suggestions",
        )
    }
)

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, folder), duck, CASES[name])
