"""Checks of list prices: within a product, and against what was charged when an order was placed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.dates import utc_wall_time
from retailflow.plans.catalog import price_change_history
from retailflow.sources.tables import SourceTables

FAR_RATIO = 20


def catalog_price_outliers(catalog: DataFrame, ratio: int | str | Decimal = FAR_RATIO) -> DataFrame:
    """Variants priced far from more than half of the other priced variants of their product.

    Two prices are far apart if they differ and the greater is at least
    ``ratio`` times the smaller.  Variants are not compared in pairs: each
    price enters one sorted sequence per product twice, as itself and as the
    bound from which greater prices are far from it.  The bounds up to a
    price count the smaller prices far from it, and the prices past its
    bound the greater ones.
    """
    priced = catalog.filter(F.col("price").isNotNull()).select("product_id", "variant_id", "price")
    price = F.col("price").cast("decimal(38,6)")
    scaled = (F.col("price") * F.lit(Decimal(ratio))).cast("decimal(38,6)")
    # At equal values, a bound that counts itself as far (0) comes before the prices (1), any other (2) after them.
    bound = F.when(scaled > price, F.struct(scaled.alias("value"), F.lit(0).alias("place"))).otherwise(
        F.struct(price.alias("value"), F.lit(2).alias("place"))
    )
    itself = F.struct(price.alias("value"), F.lit(1).alias("place"))
    sequence = priced.select("*", F.explode(F.array(itself, bound)).alias("at"))
    up_to_here = Window.partitionBy("product_id").orderBy("at")
    is_price = F.col("at.place") == 1
    prices = F.count(F.when(is_price, F.lit(1)))
    greater_far = prices.over(Window.partitionBy("product_id")) - prices.over(up_to_here)
    smaller_far = F.count(F.when(~is_price, F.lit(1))).over(up_to_here)
    return (
        sequence.withColumn("others", prices.over(Window.partitionBy("product_id")) - 1)
        .withColumn("far", F.when(is_price, smaller_far).otherwise(greater_far))
        .groupBy("product_id", "variant_id", "price", "others")
        .agg(F.sum("far").alias("far_others"))
        .filter(F.col("far_others") * 2 > F.col("others"))
        .select("product_id", "variant_id", "price", "others", "far_others")
    )


def price_at_order_time(src: SourceTables, facts: DataFrame) -> DataFrame:
    """Each order line with the base price in force when it was ordered, and what was charged beyond it.

    A price holds from its creation until the variant's next one, so a line
    meets at most one of the few periods of its variant.  Lines ordered
    before the first price keep a NULL list price.
    """
    next_price = F.lead("created_at").over(Window.partitionBy("variant_id").orderBy("created_at"))
    periods = price_change_history(src).select(
        F.col("variant_id").alias("priced_variant"),
        F.col("price").alias("list_price"),
        utc_wall_time(F.col("created_at")).alias("valid_from"),
        utc_wall_time(next_price).alias("valid_until"),
    )
    lines = facts.filter(F.col("variant_id").isNotNull())
    in_force = (
        (F.col("variant_id") == F.col("priced_variant"))
        & (F.col("order_date") >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (F.col("order_date") < F.col("valid_until")))
    )
    listed = F.col("quantity").cast("decimal(10,0)") * F.col("list_price")
    return lines.join(periods, in_force, "left").select(
        "order_id",
        "variant_id",
        "order_date",
        "line_item_amount",
        "list_price",
        (F.col("line_item_amount") - listed).cast("decimal(38,2)").alias("difference"),
    )
