"""Data-quality checks on the sources and on order-line batches.

Each check is a grouped aggregate or an anti-join over whole tables; the
result lists only the offending groups, so it is small when the data is
clean.  Repeats are found by grouping on all columns first, which treats
NULLs as equal and leaves one row per distinct one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.dates import month_start
from retailflow.functions.text import clean_text, strip_whitespace
from retailflow.operators.cleaning import ORDERS_PROFILE
from retailflow.operators.keys import key_violations
from retailflow.plans.orders import PAYMENT_PROVIDER, extracted_keys
from retailflow.schemas import ORDERS_KEY
from retailflow.sources.tables import SourceTables


def order_key_violations(src: SourceTables) -> DataFrame:
    """NULL and repeated (order_id, variant_id) keys of the order-line extract."""
    return key_violations(extracted_keys(src), ORDERS_KEY, rows="rows")


def dangling_line_variants(src: SourceTables) -> DataFrame:
    """Line variants that are NULL or name no variant row, with lines and orders.

    Lines are counted per variant first, so a variant on many lines meets the
    variant table as one row.
    """
    used = src.line_item.groupBy("variant_id").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders")
    )
    return used.join(src.product_variant.select(F.col("id").alias("variant_id")), "variant_id", "left_anti")


def duplicate_payment_sessions(src: SourceTables) -> DataFrame:
    """Carts with several payment-session rows: repeats versus separate attempts."""
    ps = src.payment_session
    distinct = ps.groupBy(*ps.columns).agg(F.count(F.lit(1)).alias("copies"))
    grouped = distinct.groupBy("cart_id").agg(
        F.sum("copies").alias("session_rows"),
        F.countDistinct("id").alias("distinct_sessions"),
        F.coalesce(F.sum(F.when(F.col("provider_id") == PAYMENT_PROVIDER, F.col("copies"))), F.lit(0)).alias("payu_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("exact_repeats"),
    )
    return grouped.filter(F.col("session_rows") > 1)


def repeated_line_items(src: SourceTables) -> DataFrame:
    """(order, variant) pairs on more than one line before deduplication."""
    li = src.line_item
    distinct = li.groupBy(*li.columns).agg(F.count(F.lit(1)).alias("copies"))
    grouped = distinct.groupBy("order_id", "variant_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("quantity").alias("distinct_quantities"),
        F.max("quantity").cast("bigint").alias("max_quantity"),
    )
    return grouped.filter(F.col("rows") > 1)


def loyalty_monthly_activity(src: SourceTables) -> DataFrame:
    """Per month of ledger entries: entries, granted, reversed and orphan entries.

    Amounts stay in minor units.  An orphan entry references no order.
    """
    ledger = src.loyalty_ledger.select("reference_id", "discount_value", "created_at")
    orders = src.shop_order.select(F.col("id").alias("reference_id"), F.lit(True).alias("known"))
    joined = ledger.join(orders, "reference_id", "left")
    value = F.col("discount_value")
    return joined.groupBy(month_start(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(F.when(value > 0, value)), F.lit(0)).cast("bigint").alias("granted"),
        F.coalesce(F.sum(F.when(value < 0, value)), F.lit(0)).cast("bigint").alias("reversed"),
        F.count(F.when(F.col("known").isNull(), F.lit(1))).alias("orphan_entries"),
    )


def text_cleaning_profile(extract: DataFrame, columns=ORDERS_PROFILE.text) -> DataFrame:
    """What cleaning does to each text column of an extract, in one pass.

    Per column: rows, NULLs before, NULLs after cleaning, and values that
    cleaning changed (including those turned to NULL).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        raw = F.col(c)
        cleaned = clean_text(raw)
        aggs += [
            F.count(F.when(raw.isNull(), F.lit(1))).alias(f"{c}__null_before"),
            F.count(F.when(cleaned.isNull(), F.lit(1))).alias(f"{c}__null_after"),
            F.count(F.when(raw.isNotNull() & (cleaned.isNull() | (cleaned != raw)), F.lit(1))).alias(
                f"{c}__trimmed"
            ),
        ]
    totals = extract.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null_before").alias("null_before"),
                F.col(f"{c}__null_after").alias("null_after"),
                F.col(f"{c}__trimmed").alias("trimmed"),
            )
            for c in columns
        ]
    )
    return totals.select("rows", F.explode(rows).alias("p")).select(
        "p.column_name", "rows", "p.null_before", "p.null_after", "p.trimmed"
    )


def approx_top_variants(src: SourceTables, support: float = 0.01) -> DataFrame:
    """Variants on at least ``support`` of all order lines, with their share.

    Counts are exact: a partially aggregated count per variant (a hot
    variant costs one row per task), compared with the total line count,
    which is a single scalar fetched once.  Exact shares meet any
    approximation bound.
    """
    li = src.line_item.select("variant_id")
    total = li.count()
    if total == 0:
        return li.select("variant_id", F.lit(None).cast("double").alias("approx_share")).limit(0)
    counts = li.filter(F.col("variant_id").isNotNull()).groupBy("variant_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= F.lit(support * total)).select(
        "variant_id", (F.col("n") / F.lit(float(total))).alias("approx_share")
    )


def payment_provider_spellings(src: SourceTables) -> DataFrame:
    """Per stored provider spelling: sessions, carts and orders, and whether it counts.

    Only sessions whose provider is exactly 'payu' qualify an order for the
    fact, so spellings such as 'PayU' or 'payu ' silently exclude orders.
    ``normalized`` is the lower-cased, stripped spelling; ``counted`` is true
    only for the exact value.  Columns: provider_id, normalized, counted,
    sessions, carts, orders.
    """
    sessions = src.payment_session.select("provider_id", "cart_id")
    order_carts = src.shop_order.select(F.col("id").alias("order_id"), "cart_id")
    per_cart = sessions.groupBy("provider_id", "cart_id").agg(F.count(F.lit(1)).alias("n"))
    with_orders = per_cart.join(order_carts, "cart_id", "left")
    return with_orders.groupBy("provider_id").agg(
        F.sum("n").cast("bigint").alias("sessions"),
        F.countDistinct("cart_id").alias("carts"),
        F.countDistinct("order_id").alias("orders"),
    ).select(
        "provider_id",
        F.lower(strip_whitespace(F.col("provider_id"))).alias("normalized"),
        (F.col("provider_id") == F.lit(PAYMENT_PROVIDER)).alias("counted"),
        "sessions",
        "carts",
        "orders",
    )
