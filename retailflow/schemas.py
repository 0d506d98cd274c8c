"""Declared schemas of the source tables and of the maintained targets.

Source schemas list only the columns the jobs read; a source may carry more.
Money is an integer count of minor units (hundredths).  Source times are
zoned (UTC) timestamps; output times are zone-less UTC wall times.
"""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
TS = T.TimestampType()
TS_NTZ = T.TimestampNTZType()
AMOUNT = T.DecimalType(11, 2)
PRICE = T.DecimalType(19, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The twelve source tables of the shop database, with the columns the jobs read.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_order": _struct(
        ("id", BIGINT),
        ("display_id", BIGINT),
        ("customer_id", BIGINT),
        ("billing_address_id", BIGINT),
        ("distributor_id", BIGINT),
        ("distributor_name", TEXT),
        ("cart_id", BIGINT),
        ("created_at", TS),
        ("updated_at", TS),
        ("shipped_at", TS),
        ("delivered_at", TS),
        ("ts_order_status", TEXT),
    ),
    "shop_customer": _struct(
        ("id", BIGINT), ("first_name", TEXT), ("phone", TEXT), ("ts_pincode", TEXT)
    ),
    "address": _struct(("id", BIGINT), ("city", TEXT), ("province", TEXT)),
    "payment_session": _struct(
        ("id", BIGINT), ("cart_id", BIGINT), ("provider_id", TEXT), ("amount", BIGINT), ("data", TEXT)
    ),
    "line_item": _struct(
        ("order_id", BIGINT),
        ("variant_id", BIGINT),
        ("description", TEXT),
        ("quantity", INT),
        ("unit_price", BIGINT),
    ),
    "cart": _struct(("id", BIGINT), ("context", TEXT)),
    "loyalty_ledger": _struct(
        ("id", BIGINT), ("reference_id", BIGINT), ("discount_value", BIGINT), ("created_at", TS)
    ),
    "product": _struct(
        ("id", BIGINT), ("ts_style", TEXT), ("title", TEXT), ("created_at", TS), ("deleted_at", TS)
    ),
    "product_variant": _struct(
        ("id", BIGINT), ("product_id", BIGINT), ("title", TEXT), ("deleted_at", TS)
    ),
    "money_amount": _struct(
        ("id", BIGINT),
        ("variant_id", BIGINT),
        ("amount", BIGINT),
        ("currency_code", TEXT),
        ("created_at", TS),
        ("region_id", BIGINT),
        ("price_list_id", BIGINT),
        ("min_quantity", INT),
    ),
    "product_category": _struct(("id", BIGINT), ("handle", TEXT), ("name", TEXT)),
    "product_category_product": _struct(("product_id", BIGINT), ("product_category_id", BIGINT)),
}

ORDER_SOURCES = (
    "shop_order",
    "shop_customer",
    "address",
    "payment_session",
    "line_item",
    "cart",
    "loyalty_ledger",
    "product_variant",
    "product",
)
CATALOG_SOURCES = (
    "product",
    "product_variant",
    "money_amount",
    "product_category",
    "product_category_product",
)

# The order-line fact, keyed by (order_id, variant_id).
ORDERS_SCHEMA = _struct(
    ("order_id", BIGINT),
    ("order_date", TS_NTZ),
    ("dispatch_date", TS_NTZ),
    ("delivered_date", TS_NTZ),
    ("customer_id", BIGINT),
    ("retailer_name", TEXT),
    ("contact", TEXT),
    ("style", TEXT),
    ("variant_id", BIGINT),
    ("product_id", BIGINT),
    ("size", TEXT),
    ("quantity", BIGINT),
    ("distributor", TEXT),
    ("line_item_amount", AMOUNT),
    ("total_amount", AMOUNT),
    ("mode", TEXT),
    ("city", TEXT),
    ("province", TEXT),
    ("ts_pincode", TEXT),
    ("platform", TEXT),
)
ORDERS_KEY = ("order_id", "variant_id")
ORDER_COLUMNS = tuple(ORDERS_SCHEMA.fieldNames())

# The variant catalogue, keyed by variant_id.
PRODUCTS_SCHEMA = _struct(
    ("product_id", BIGINT),
    ("style", TEXT),
    ("product_title", TEXT),
    ("launch_date", TS_NTZ),
    ("variant_id", BIGINT),
    ("size", TEXT),
    ("price", PRICE),
    ("category_level_1", TEXT),
    ("category_level_2", TEXT),
    ("category_level_3", TEXT),
)
PRODUCTS_KEY = ("variant_id",)
PRODUCT_COLUMNS = tuple(PRODUCTS_SCHEMA.fieldNames())

# The sync log: one row per run of a table's load.  The latest run per
# table_name is that table's status; run_at and run_id order the runs.
SYNC_LOG_SCHEMA = _struct(
    ("table_name", TEXT),
    ("last_sync_at", TS_NTZ),
    ("rows_synced", BIGINT),
    ("status", TEXT),
    ("error", TEXT),
    ("run_at", TS_NTZ),
    ("run_id", TEXT),
)
SYNC_STATUS_COLUMNS = ("table_name", "last_sync_at", "rows_synced", "status", "error")


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for readers and JDBC column types."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)

# The change feed of orders and their lines, which the shop keeps beside its tables.
ORDER_CHANGE_SCHEMA = _struct(
    ("change_id", BIGINT),
    ("order_id", BIGINT),
    ("display_id", BIGINT),
    ("variant_id", BIGINT),
    ("operation", TEXT),
    ("updated_at", TS),
    ("arrived_at", TS),
)

# Distributors as they are called today, which the shop keeps beside its tables.
DISTRIBUTOR_SCHEMA = _struct(("id", BIGINT), ("business_name", TEXT))

# Daily sales per distributor, and what each order adds to them.
SALES_TOTALS_SCHEMA = _struct(
    ("order_id", BIGINT),
    ("day", T.DateType()),
    ("distributor", TEXT),
    ("orders", BIGINT),
    ("lines", BIGINT),
    ("quantity", BIGINT),
    ("revenue", T.DecimalType(21, 2)),
)
