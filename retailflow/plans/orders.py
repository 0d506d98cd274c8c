"""The order-line fact and its building blocks.

``order_lines(src, W)`` is the flagship plan: orders changed after watermark
W that are placed, belong to a real retailer and have a ``payu`` payment
session, expanded to their lines and denormalised with customer, address,
payment, cart, loyalty and catalogue attributes, then cleaned and reduced to
one row per ``(order_id, variant_id)``.

Join layout, chosen so each shuffle is paid once and on the narrowest rows:

* the watermark and status filters are pushed into the ``shop_order`` scan;
* payment session and cart (both on ``cart_id``), address and customer are
  joined while there is still one row per order, before the fan-out to lines;
* the loyalty ledger is summed per order *before* the join (partial
  aggregation map-side), and it and the lines join on the order id, so both
  reuse one hash partitioning of the orders;
* variants pick up their product first, so the lines, while still narrow,
  are shuffled once for both and once to meet the wide per-order rows; an
  incremental run semi-joins them to the changed orders before;
* the fact keeps the best session of an order and the best line of an order
  and variant before these meet, so no joined row is shuffled again and a
  report carries only the columns it needs.

No join is forced to broadcast: Spark broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution splits skewed partitions (one retail chain holds a few
percent of all orders).  The lines of the best-selling variants, of which one
is on a tenth of all lines, are spread over several tasks before.
"""

from __future__ import annotations

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.dates import DEFAULT_ZONE, next_day, time_literal, utc_wall_time
from retailflow.functions.json import json_field_text
from retailflow.functions.money import checked_line_amount, line_amount, order_total
from retailflow.functions.platform import DEFAULT_PLATFORM_RULES, classify_platform
from retailflow.operators.cleaning import ORDERS_PROFILE, clean_columns
from retailflow.operators.dedup import keep_first
from retailflow.schemas import ORDER_COLUMNS
from retailflow.sources.tables import SourceTables

DEFAULT_WATERMARK = datetime(2000, 1, 1, 0, 0, 0)

# Order statuses that never enter the fact (exact, case-sensitive).
EXCLUDED_STATUSES = ("not placed", "payment pending")
# The only payment provider whose sessions count (exact).
PAYMENT_PROVIDER = "payu"
# The pincode that marks test accounts (exact, untrimmed).
TEST_PINCODE = "888888"
# Order lines that one task of the fact sorts and groups.
LINES_PER_TASK = 100_000
# Of how many variants the lines are spread over several tasks, if they are too many for one.
SPREAD_VARIANTS = 1_000
# In at most how many partitions lines meet their variants.  Up to this number, a task that reads lines
# writes them to files at once; for more, it would hold all its lines in memory to sort them.
VARIANT_TASKS = 200


def changed_orders(src: SourceTables, watermark: datetime | str = DEFAULT_WATERMARK) -> DataFrame:
    """Orders updated strictly after ``watermark`` whose status qualifies.

    A NULL status, or exactly 'not placed' or 'payment pending', drops the
    order; other spellings such as 'NOT PLACED' qualify.
    """
    o = src.shop_order
    return o.filter(
        (F.col("updated_at") > time_literal(watermark))
        & F.col("ts_order_status").isNotNull()
        & ~F.col("ts_order_status").isin(*EXCLUDED_STATUSES)
    )


def retailers(src: SourceTables) -> DataFrame:
    """Customers that can place qualifying orders: pincode set and not the test value."""
    c = src.shop_customer
    return c.filter(F.col("ts_pincode").isNotNull() & (F.col("ts_pincode") != TEST_PINCODE))


def payu_sessions(src: SourceTables) -> DataFrame:
    """Payment-session rows of the counted provider; repeated rows stay repeated."""
    return src.payment_session.filter(F.col("provider_id") == PAYMENT_PROVIDER)


def eligible_orders(src: SourceTables, watermark: datetime | str = DEFAULT_WATERMARK) -> DataFrame:
    """Orders that qualify for the fact, with their number of payu session rows.

    Columns: id, display_id, updated_at, payu_sessions.  The sessions are
    counted per cart (partial aggregation) before joining, so an order pays
    for one row, not one per session.
    """
    orders = changed_orders(src, watermark).select("id", "display_id", "updated_at", "customer_id", "cart_id")
    customers = retailers(src).select(F.col("id").alias("customer_id"))
    sessions = payu_sessions(src).groupBy("cart_id").agg(F.count(F.lit(1)).alias("payu_sessions"))
    return (
        orders.join(customers, "customer_id", "inner")
        .join(sessions, "cart_id", "inner")
        .select("id", "display_id", "updated_at", "payu_sessions")
    )


def loyalty_discounts(src: SourceTables) -> DataFrame:
    """Summed loyalty discount per referenced order over the whole ledger.

    Reversals (negative entries) count; NULL entries are ignored; a group of
    only NULLs sums to NULL.  Columns: reference_id, discount_value.
    """
    return src.loyalty_ledger.groupBy("reference_id").agg(
        F.sum("discount_value").cast("bigint").alias("discount_value")
    )


def cart_platforms(src: SourceTables, rules=DEFAULT_PLATFORM_RULES) -> DataFrame:
    """Each cart's user agent and platform.  Columns: cart_id, user_agent, platform."""
    ua = json_field_text(F.col("context"), "user_agent")
    return src.cart.select(
        F.col("id").alias("cart_id"), ua.alias("user_agent"), classify_platform(ua, rules).alias("platform")
    )


def session_modes(src: SourceTables) -> DataFrame:
    """Each payment session's mode read from its JSON data, repeats kept."""
    return src.payment_session.select(
        "id", "cart_id", "provider_id", json_field_text(F.col("data"), "mode").alias("mode")
    )


def line_amounts(src: SourceTables) -> DataFrame:
    """Each order line's money value in major units, repeats kept."""
    li = src.line_item
    return li.select(
        "order_id",
        "variant_id",
        F.col("quantity").cast("bigint").alias("quantity"),
        "unit_price",
        line_amount(F.col("unit_price"), F.col("quantity")).alias("line_item_amount"),
    )


def order_totals(src: SourceTables) -> DataFrame:
    """Payment plus loyalty discount per order and payu session row.

    No status or watermark filter; repeated session rows repeat.  Columns:
    order_id, session_id, amount, discount_value, total_amount.
    """
    o = src.shop_order.select(F.col("id").alias("order_id"), "cart_id")
    ps = payu_sessions(src).select(F.col("id").alias("session_id"), "cart_id", "amount")
    ll = loyalty_discounts(src).withColumnRenamed("reference_id", "order_id")
    return (
        o.join(ps, "cart_id", "inner")
        .join(ll, "order_id", "left")
        .select(
            "order_id",
            "session_id",
            "amount",
            "discount_value",
            order_total(F.col("amount"), F.col("discount_value")).alias("total_amount"),
        )
    )


def dispatch_delivery_dates(src: SourceTables, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per order: order_date (UTC wall time), and the day after shipping and delivery."""
    return src.shop_order.select(
        "id",
        utc_wall_time(F.col("created_at")).alias("order_date"),
        next_day(F.col("shipped_at"), zone).alias("dispatch_date"),
        next_day(F.col("delivered_at"), zone).alias("delivered_date"),
    )


def fact_tasks(src: SourceTables) -> int:
    """In how many partitions orders meet their lines.

    One stage sorts and groups the same rows several times, and adaptive
    execution merges its partitions by their compressed bytes, a small part
    of what they take in memory.  Partitions of a given number are not
    merged, and as it follows the number of lines, a task stays equally small
    for tables of any size.
    """
    return max(src.spark.sparkContext.defaultParallelism, ceil(src.line_item.count() / LINES_PER_TASK))


def _order_sessions(src: SourceTables, watermark: datetime | str, zone: str, platform_rules, tasks: int) -> DataFrame:
    """Everything the extract says about an order: one row per eligible order and payu session row.

    Keyed and hash-partitioned by the order's id (``o_id``) into ``tasks``
    partitions, on which the ledger and the lines join.
    """
    o = changed_orders(src, watermark).select(
        F.col("id").alias("o_id"),
        "display_id",
        "customer_id",
        "billing_address_id",
        "distributor_name",
        "cart_id",
        "created_at",
        "updated_at",
        "shipped_at",
        "delivered_at",
    )
    c = retailers(src).select(F.col("id").alias("customer_id"), "first_name", "phone", "ts_pincode")
    # Only the two values read from the JSON texts are shuffled, not the texts.
    ps = payu_sessions(src).select(
        "cart_id", F.col("amount").alias("ps_amount"), json_field_text(F.col("data"), "mode").alias("mode")
    )
    ct = cart_platforms(src, platform_rules).select("cart_id", "platform")
    no_cart = classify_platform(F.lit(None).cast("string"), platform_rules)
    a = src.address.select(F.col("id").alias("billing_address_id"), "city", "province")
    # Only the changed orders' ledger entries enter the sum: on an incremental
    # run the semi-join keeps a small batch from shuffling the whole ledger,
    # and on a full load it is the shuffle the join needs anyway.
    ll = (
        src.loyalty_ledger.select(F.col("reference_id").alias("o_id"), "discount_value")
        .join(o.select("o_id").repartition(tasks, "o_id"), "o_id", "left_semi")
        .groupBy("o_id")
        .agg(F.sum("discount_value").cast("bigint").alias("discount_value"))
        .repartition(tasks, "o_id")
    )
    joined = (
        o.join(ps, "cart_id", "inner")
        .join(ct, "cart_id", "left")
        .withColumn("platform", F.coalesce("platform", no_cart))
        .join(a, "billing_address_id", "left")
        # The retailer's long texts come last, so they are shuffled once.
        .join(c, "customer_id", "inner")
        .repartition(tasks, "o_id")
        .join(ll, "o_id", "left")
    )
    return joined.select(
        "o_id",
        F.col("display_id").alias("order_id"),
        utc_wall_time(F.col("created_at")).alias("order_date"),
        next_day(F.col("shipped_at"), zone).alias("dispatch_date"),
        next_day(F.col("delivered_at"), zone).alias("delivered_date"),
        "customer_id",
        F.col("first_name").alias("retailer_name"),
        F.col("phone").alias("contact"),
        F.col("distributor_name").alias("distributor"),
        order_total(F.col("ps_amount"), F.col("discount_value")).alias("total_amount"),
        "mode",
        "city",
        "province",
        "ts_pincode",
        "platform",
        "updated_at",
    )


def _is_full_load(watermark: datetime | str) -> bool:
    """Whether ``watermark`` is so early that all orders changed after it."""
    return isinstance(watermark, datetime) and watermark.replace(tzinfo=None) <= DEFAULT_WATERMARK


def _variants(src: SourceTables) -> DataFrame:
    """Every variant's id, also as ``line_variant_id``, on which the lines join."""
    return src.product_variant.select(F.col("id").alias("line_variant_id"), F.col("id").alias("variant_id"), "product_id")


def _styled_variants(src: SourceTables) -> DataFrame:
    """The variants with the id and style of their product, if it exists."""
    products = src.product.select(
        F.col("id").alias("of_product"), F.col("id").alias("product_id"), F.col("ts_style").alias("style")
    )
    variants = _variants(src).withColumnRenamed("product_id", "of_product")
    return variants.join(products, "of_product", "left").drop("of_product")


def _best_sellers(lines: DataFrame) -> tuple[list[int], int]:
    """Variants with more than ``LINES_PER_TASK`` lines, and in how many slices the lines of the first of them fit.

    The counts are approximate and only decide which task joins a line.
    """
    top = lines.filter(F.col("variant_id").isNotNull()).agg(
        F.expr(f"approx_top_k(variant_id, {SPREAD_VARIANTS}, {10 * SPREAD_VARIANTS})").alias("top")
    ).first()["top"]
    counts = {row["item"]: row["count"] for row in top or [] if row["count"] > LINES_PER_TASK}
    return list(counts), ceil(max(counts.values(), default=1) / LINES_PER_TASK)


def _with_variants(lines: DataFrame, variants: DataFrame, best_sellers: list[int], slices: int, tasks: int) -> DataFrame:
    """``lines`` with their row of ``variants``, if it exists.

    One variant can be on a tenth of all lines, which would meet in one task.
    So the lines of ``best_sellers`` are dealt out into ``slices`` by their
    order, and the rows of these few variants are repeated for every slice.
    If the variants are too many to broadcast, the lines follow them into
    ``tasks`` partitions, which adaptive execution doesn't merge.
    """
    keys = ["line_variant_id"]
    if best_sellers:
        keys.append("slice")
        is_spread = F.col("line_variant_id").isin(best_sellers)
        lines = lines.withColumn("slice", F.when(is_spread, F.pmod(F.hash("o_id"), F.lit(slices))).otherwise(0))
        all_slices = F.when(is_spread, F.sequence(F.lit(0), F.lit(slices - 1))).otherwise(F.array(F.lit(0)))
        variants = variants.withColumn("slice", F.explode(all_slices))
    return lines.join(variants.repartition(tasks, *keys), keys, "left").drop(*keys)


def _changed_lines(src: SourceTables, watermark: datetime | str, variants: DataFrame, tasks: int) -> DataFrame:
    """Lines of the changed orders with their row of ``variants``, if it exists.

    Hash-partitioned by the order's id into ``tasks`` partitions, on which
    the orders join.  In an incremental run the ids of the changed orders,
    straight from the filtered order scan, keep the other lines from being
    shuffled.  A full load needs nearly all lines, so they are shuffled at
    once, and those of other orders drop out when the orders join.
    """
    lines = src.line_item.select(
        F.col("order_id").alias("o_id"),
        F.col("variant_id").alias("line_variant_id"),
        F.col("description").alias("size"),
        F.col("quantity").cast("bigint").alias("quantity"),
        "unit_price",
    )
    if not _is_full_load(watermark):
        changed_ids = changed_orders(src, watermark).select(F.col("id").alias("o_id")).repartition(tasks, "o_id")
        lines = lines.join(changed_ids, "o_id", "left_semi")
    return _with_variants(lines, variants, *_best_sellers(src.line_item), min(tasks, VARIANT_TASKS)).repartition(tasks, "o_id")


def extract_orders_since(
    src: SourceTables,
    watermark: datetime | str = DEFAULT_WATERMARK,
    zone: str = DEFAULT_ZONE,
    platform_rules=DEFAULT_PLATFORM_RULES,
) -> DataFrame:
    """The raw denormalised order-line extract since ``watermark``.

    One row per eligible order x payu session row x line (an order without
    lines gives one row with NULL line values), with left lookups of variant,
    product, address, cart and summed loyalty discount; soft-deleted
    catalogue rows are included.  Values are raw (not cleaned).
    """
    tasks = fact_tasks(src)
    sessions = _order_sessions(src, watermark, zone, platform_rules, tasks)
    lines = _changed_lines(src, watermark, _styled_variants(src), tasks)
    return (
        sessions.join(lines, "o_id", "left")
        .withColumn("line_item_amount", line_amount(F.col("unit_price"), F.col("quantity")))
        .select(*ORDER_COLUMNS)
    )


def extracted_keys(src: SourceTables, watermark: datetime | str = DEFAULT_WATERMARK) -> DataFrame:
    """The keys of the extract's rows with their number of rows, without building the rows.

    Columns: order_id, variant_id, rows.
    """
    orders = eligible_orders(src, watermark).select(
        F.col("id").alias("o_id"), F.col("display_id").alias("order_id"), "payu_sessions"
    )
    lines = _changed_lines(src, watermark, _variants(src), fact_tasks(src)).groupBy("o_id", "variant_id").agg(F.count(F.lit(1)).alias("lines"))
    return orders.join(lines, "o_id", "left").select(
        "order_id", "variant_id", (F.col("payu_sessions") * F.coalesce("lines", F.lit(1))).alias("rows")
    )


def _best_lines(lines: DataFrame) -> DataFrame:
    """Per order and variant the line with the greatest quantity, then amount, then size (NULLs last).

    ``highest_price`` and ``highest_minor`` are the greatest absolute unit
    price and amount of all its lines, for the range checks of orders that
    turn out to be eligible; ``lines`` is their number.  The partitions of
    ``lines``, by the order's id, are kept.
    """
    price = F.col("unit_price").cast("decimal(19,0)")
    minor = price * F.col("quantity").cast("decimal(10,0)")
    best = lines.groupBy("o_id", "variant_id").agg(
        F.max("product_id").alias("product_id"),  # the same on all lines of a variant
        F.max("style").alias("style"),
        F.max(F.struct("quantity", minor.alias("minor"), "size")).alias("best"),
        F.max(F.abs(price)).alias("highest_price"),
        F.max(F.abs(minor)).alias("highest_minor"),
        F.count(F.lit(1)).alias("lines"),
    )
    return best.select("*", "best.*").drop("best")


def order_lines(
    src: SourceTables,
    watermark: datetime | str = DEFAULT_WATERMARK,
    zone: str = DEFAULT_ZONE,
    platform_rules=DEFAULT_PLATFORM_RULES,
    keep_updated_at: bool = False,
    keep_source_rows: bool = False,
) -> DataFrame:
    """The cleaned order-line fact since ``watermark``: unique (order_id, variant_id).

    Text columns are stripped and sentinel strings nulled.  Of the extract's
    rows with one key, the one with the greatest quantity, then line amount,
    total, size and mode stays (NULLs last).  Quantity, amount and size belong
    to the line, total and mode to the payment session, and an order's
    sessions meet all its lines; so the best session per order and the best
    line per order and variant are found apart, before they are joined, and
    the joined rows need no further shuffle.

    ``keep_updated_at`` adds the order's ``updated_at``, which the sync uses
    to advance its watermark; ``keep_source_rows`` adds ``source_rows``, the
    number of extract rows that the row stands for.
    """
    tasks = fact_tasks(src)
    sessions = clean_columns(_order_sessions(src, watermark, zone, platform_rules, tasks), ORDERS_PROFILE)
    if keep_source_rows:
        sessions = sessions.withColumn("sessions", F.count(F.lit(1)).over(Window.partitionBy("o_id")))
    sessions = keep_first(sessions, ["o_id"], [("total_amount", "desc"), ("mode", "desc")], break_ties=False)
    lines = _best_lines(clean_columns(_changed_lines(src, watermark, _styled_variants(src), tasks), ORDERS_PROFILE))
    facts = sessions.join(lines, "o_id", "left").withColumn(
        "line_item_amount", checked_line_amount(F.col("minor"), F.col("highest_price"), F.col("highest_minor"))
    )
    columns = [*ORDER_COLUMNS]
    if keep_updated_at:
        columns.append("updated_at")
    if keep_source_rows:
        facts = facts.withColumn("source_rows", F.col("sessions") * F.coalesce("lines", F.lit(1)))
        columns.append("source_rows")
    return facts.select(*columns)


def excluded_orders(src: SourceTables, watermark: datetime | str = DEFAULT_WATERMARK) -> DataFrame:
    """Every order the fact leaves out, with the first test it fails.

    Reasons, in order: not_changed, status, no_customer,
    test_or_missing_pincode, no_payu_session.  Together with
    ``eligible_orders`` this holds every order exactly once.
    """
    o = src.shop_order.select("id", "display_id", "customer_id", "cart_id", "updated_at", "ts_order_status")
    customers = src.shop_customer.select(F.col("id").alias("c_id"), F.col("ts_pincode"))
    has_payu = (
        payu_sessions(src).select("cart_id").distinct().select("cart_id", F.lit(True).alias("has_payu"))
    )
    joined = o.join(customers, o.customer_id == customers.c_id, "left").join(has_payu, "cart_id", "left")
    reason = (
        F.when(F.col("updated_at") <= time_literal(DEFAULT_WATERMARK if watermark is None else watermark), "not_changed")
        .when(F.col("ts_order_status").isNull() | F.col("ts_order_status").isin(*EXCLUDED_STATUSES), "status")
        .when(F.col("c_id").isNull(), "no_customer")
        .when(F.col("ts_pincode").isNull() | (F.col("ts_pincode") == TEST_PINCODE), "test_or_missing_pincode")
        .when(F.col("has_payu").isNull(), "no_payu_session")
    )
    return joined.select("id", "display_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
