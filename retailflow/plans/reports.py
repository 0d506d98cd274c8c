"""Sales reports over the order-line fact and the catalogue.

Every report takes the fact (``order_lines``) as a DataFrame, plus the
catalogue where it needs one, and is a grouped aggregate: Spark aggregates
partially in each task before the shuffle, so a hot key (the largest
retailer, the best-selling variant) costs one partial row per task.

``total_amount`` repeats on every line of an order, so no report sums it
over lines; revenue is the sum of ``line_item_amount``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.dates import month_start, whole_months_between
from retailflow.operators.windows import previous_row

REVENUE_TYPE = "decimal(21,2)"
LAUNCH_WINDOW_DAYS = 90


def _revenue(col: str = "line_item_amount"):
    return F.sum(col).cast(REVENUE_TYPE)


def _quantity():
    return F.sum("quantity").cast("bigint")


def daily_sales(facts: DataFrame) -> DataFrame:
    """Per calendar day of order_date: orders, lines, quantity, revenue."""
    return (
        facts.groupBy(F.col("order_date").cast("date").alias("day"))
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            _quantity().alias("quantity"),
            _revenue().alias("revenue"),
        )
    )


def monthly_platform_sales(facts: DataFrame) -> DataFrame:
    """Per month and platform: orders, lines, revenue."""
    return facts.groupBy(month_start(F.col("order_date")).alias("month"), "platform").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _revenue().alias("revenue"),
    )


def distributor_revenue(facts: DataFrame) -> DataFrame:
    """Per distributor name: orders, distinct retailers, quantity, revenue."""
    return facts.groupBy("distributor").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("retailers"),
        _quantity().alias("quantity"),
        _revenue().alias("revenue"),
    )


def province_city_sales(facts: DataFrame) -> DataFrame:
    """Per billing province and city: orders, distinct retailers, revenue."""
    return facts.groupBy("province", "city").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("retailers"),
        _revenue().alias("revenue"),
    )


def top_variants_by_quantity(facts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` variants with the greatest ordered quantity, ranked 1..k.

    Ties go to the smaller variant_id.  The top k is taken with an ordered
    limit (a per-task top-k merged once), so only k rows are ever ranked.
    """
    per_variant = (
        facts.filter(F.col("variant_id").isNotNull())
        .groupBy("variant_id")
        .agg(
            F.max("product_id").alias("product_id"),
            F.coalesce(_quantity(), F.lit(0).cast("bigint")).alias("quantity"),
            F.countDistinct("order_id").alias("orders"),
        )
    )
    order = [F.col("quantity").desc(), F.col("variant_id").asc()]
    top = per_variant.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "variant_id",
        "product_id",
        "quantity",
        "orders",
    )


def retailer_summary(facts: DataFrame) -> DataFrame:
    """Per retailer: name, orders, first and last order time, quantity, revenue."""
    return facts.groupBy("customer_id").agg(
        F.max("retailer_name").alias("retailer_name"),
        F.countDistinct("order_id").alias("orders"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
        _quantity().alias("quantity"),
        _revenue().alias("revenue"),
    )


def category_sales(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogue category levels 1 and 2: variants, orders, quantity, revenue.

    Lines of variants the catalogue lacks drop out.
    """
    categories = catalog.select("variant_id", "category_level_1", "category_level_2")
    return (
        facts.join(categories, "variant_id", "inner")
        .groupBy("category_level_1", "category_level_2")
        .agg(
            F.countDistinct("variant_id").alias("variants"),
            F.countDistinct("order_id").alias("orders"),
            _quantity().alias("quantity"),
            _revenue().alias("revenue"),
        )
    )


def style_sales(facts: DataFrame) -> DataFrame:
    """Per style code: orders, distinct products, quantity, revenue."""
    return facts.groupBy("style").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("product_id").alias("products"),
        _quantity().alias("quantity"),
        _revenue().alias("revenue"),
    )


def payment_mode_mix(facts: DataFrame) -> DataFrame:
    """Per payment mode: orders with a line of that mode, and lines."""
    return facts.groupBy("mode").agg(
        F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines")
    )


def delivery_lead_times(facts: DataFrame) -> DataFrame:
    """Per billing province: delivered orders and days from order to delivery date."""
    per_order = (
        facts.filter(F.col("delivered_date").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max("order_date").alias("order_date"),
            F.max("delivered_date").alias("delivered_date"),
            F.max("province").alias("province"),
        )
        .withColumn("days", F.datediff(F.col("delivered_date").cast("date"), F.col("order_date").cast("date")))
    )
    return per_order.groupBy("province").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("days").cast("double").alias("avg_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def retailer_cohort_retention(facts: DataFrame) -> DataFrame:
    """Active retailers per first-order month cohort and months since it.

    Activity is reduced to distinct (retailer, month) pairs first; the
    cohort month is a window minimum over a retailer's pairs (at most one row
    per month, so even the largest retailer is small there), and the cohort
    size a window over the final counts.  One chain, no self-joins.
    """
    active = facts.select("customer_id", month_start(F.col("order_date")).alias("month")).distinct()
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    counted = with_cohort.groupBy(
        "cohort_month", whole_months_between(F.col("cohort_month"), F.col("month")).alias("months_since")
    ).agg(F.count(F.lit(1)).alias("retailers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("retailers"))).over(Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "months_since", "retailers", size.alias("cohort_size"))


def retailer_reorder_intervals(facts: DataFrame) -> DataFrame:
    """Each retailer's orders after its first, with the previous order and the gap in days.

    The per-retailer ordering is split by order day (``previous_row``), so
    the largest retailer's orders spread over many tasks.
    """
    orders = facts.select("customer_id", "order_id", "order_date").distinct()
    with_prev = previous_row(
        orders,
        group=["customer_id"],
        order=["order_date", "order_id"],
        split=F.col("order_date").cast("date"),
        carry=["order_id", "order_date"],
    )
    gap = F.unix_micros(F.col("order_date").cast("timestamp")) - F.unix_micros(
        F.col("previous_order_date").cast("timestamp")
    )
    return with_prev.filter(F.col("previous_order_id").isNotNull()).select(
        "customer_id",
        "order_id",
        "previous_order_id",
        (gap / F.lit(86_400_000_000.0)).alias("days_since_previous"),
    )


def variant_daily_demand(facts: DataFrame) -> DataFrame:
    """Per variant and day: quantity, lines and orders."""
    return (
        facts.filter(F.col("variant_id").isNotNull())
        .groupBy("variant_id", F.col("order_date").cast("date").alias("day"))
        .agg(
            _quantity().alias("quantity"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("order_id").alias("orders"),
        )
    )


def price_realization(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per variant: charged line value against quantity x current base price.

    Lines are summed per variant before the one price of each variant joins.
    """
    sold = (
        facts.filter(F.col("quantity").isNotNull() & F.col("line_item_amount").isNotNull())
        .groupBy("variant_id")
        .agg(F.count(F.lit(1)).alias("lines"), _quantity().alias("quantity"), _revenue().alias("charged"))
    )
    prices = catalog.filter(F.col("price").isNotNull()).select("variant_id", "price")
    priced = sold.join(prices, "variant_id", "inner")
    list_value = (F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,2)")
    return priced.select("variant_id", "lines", "quantity", "charged", list_value.alias("list_value")).withColumn(
        "realization",
        F.when(F.col("list_value") != 0, F.col("charged").cast("double") / F.col("list_value").cast("double")),
    )


def approx_distinct_retailers_by_distributor(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per distributor: a HyperLogLog++ estimate of distinct retailers (``rsd`` relative error)."""
    return facts.groupBy("distributor").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_retailers")
    )


ORDER_VALUE_QUANTILES = (0.5, 0.9, 0.99)


def approx_order_value_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-order totals (one value per order).

    ``percentile_approx`` merges per-task sketches; its rank error is at
    most n / accuracy.
    """
    per_order = (
        facts.filter(F.col("total_amount").isNotNull())
        .groupBy("order_id")
        .agg(F.max("total_amount").cast("double").alias("total_amount"))
    )
    qs = F.array(*[F.lit(q) for q in ORDER_VALUE_QUANTILES])
    sketch = per_order.agg(F.percentile_approx("total_amount", qs, accuracy).alias("values"))
    return sketch.filter(F.col("values").isNotNull()).select(
        F.explode(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("total_amount"))).alias("q")
    ).select(F.col("q.quantile").cast("double").alias("quantile"), F.col("q.total_amount").alias("total_amount"))


def distributor_monthly_growth(facts: DataFrame) -> DataFrame:
    """Per distributor and month: revenue and its change from the month before.

    The monthly totals are tiny next to the fact (distributors x months); a
    window over each distributor's months finds the previous row, which
    counts only if it is exactly the preceding calendar month (gaps are not
    bridged).
    """
    monthly = facts.groupBy("distributor", month_start(F.col("order_date")).alias("month")).agg(
        F.coalesce(_revenue(), F.lit(0).cast(REVENUE_TYPE)).alias("revenue")
    )
    by_month = Window.partitionBy("distributor").orderBy("month")
    adjacent = F.lag("month").over(by_month) == F.add_months(F.col("month"), -1)
    previous = F.when(adjacent, F.lag("revenue").over(by_month))
    return monthly.select("distributor", "month", "revenue", previous.alias("previous_revenue")).withColumn(
        "change", (F.col("revenue") - F.col("previous_revenue")).cast("decimal(22,2)")
    )


def product_launch_performance(facts: DataFrame, catalog: DataFrame, days: int = LAUNCH_WINDOW_DAYS) -> DataFrame:
    """Per catalogue product: orders, quantity and revenue in its first ``days`` after launch."""
    products = catalog.filter(F.col("launch_date").isNotNull()).select("product_id", "launch_date").distinct()
    variants = catalog.filter(F.col("launch_date").isNotNull()).select(
        "variant_id", F.col("product_id").alias("cat_product_id"), F.col("launch_date").alias("cat_launch_date")
    )
    in_window = facts.select("variant_id", "order_id", "order_date", "quantity", "line_item_amount").join(
        variants, "variant_id", "inner"
    ).filter(
        (F.col("order_date") >= F.col("cat_launch_date"))
        & (F.col("order_date") < F.col("cat_launch_date") + F.expr(f"INTERVAL {int(days)} DAYS"))
    )
    sold = in_window.groupBy(
        F.col("cat_product_id").alias("product_id"), F.col("cat_launch_date").alias("launch_date")
    ).agg(
        F.countDistinct("order_id").alias("orders"),
        _quantity().alias("quantity"),
        _revenue().alias("revenue"),
    )
    return products.join(sold, ["product_id", "launch_date"], "left").select(
        "product_id",
        "launch_date",
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("quantity", F.lit(0).cast("bigint")).alias("quantity"),
        F.coalesce("revenue", F.lit(0).cast(REVENUE_TYPE)).alias("revenue"),
    )


def order_total_reconciliation(facts: DataFrame) -> DataFrame:
    """Per order: its total against the sum of its line amounts."""
    return facts.groupBy("order_id").agg(
        F.max("total_amount").alias("total_amount"),
        _revenue().alias("lines_amount"),
        F.count(F.lit(1)).alias("lines"),
    ).select(
        "order_id",
        "total_amount",
        "lines_amount",
        (F.col("total_amount") - F.col("lines_amount")).cast("decimal(22,2)").alias("difference"),
        "lines",
    )
