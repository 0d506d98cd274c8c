"""The variant catalogue and its building blocks.

``product_catalog(src)`` lists every active variant with its product's
attributes, its latest base price and the greatest category name at each of
three path levels.  Category levels are reduced to one row per product
*before* joining, rather than joining every link to the variants and
grouping the wide rows afterwards, and the latest price is a top-1-per-variant window
that Spark plans with a map-side ``WindowGroupLimit``.  The category tree is
tiny and fixed, so Spark broadcasts it by size on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.dates import utc_wall_time
from retailflow.functions.money import minor_to_major
from retailflow.operators.cleaning import PRODUCTS_PROFILE, clean_table
from retailflow.operators.dedup import keep_first
from retailflow.schemas import PRODUCT_COLUMNS
from retailflow.sources.tables import SourceTables

CATEGORY_LEVELS = 3
PATH_SEPARATOR = "/"


def base_prices(src: SourceTables) -> DataFrame:
    """Base-price rows: no region, no price list, minimum quantity NULL or 1."""
    m = src.money_amount
    return m.filter(
        F.col("region_id").isNull()
        & F.col("price_list_id").isNull()
        & (F.col("min_quantity").isNull() | (F.col("min_quantity") == 1))
    )


def latest_base_price(src: SourceTables) -> DataFrame:
    """Each variant's current base price.

    The winner is the base-price row with the latest ``created_at``, where an
    undated row ranks above every date, then the greater amount (NULLs
    last).  The currency is not converted.  Columns: variant_id, price
    (decimal(19,2)), created_at.
    """
    rows = base_prices(src).select("variant_id", "amount", "created_at")
    winners = keep_first(rows, ["variant_id"], [("created_at", "desc_nulls_first"), ("amount", "desc")])
    return winners.select("variant_id", minor_to_major(F.col("amount")).alias("price"), "created_at")


def category_path_split(src: SourceTables) -> DataFrame:
    """Each category handle split into its first three '/' segments, exactly.

    A segment past the last is ''; a NULL handle gives NULL levels.
    """
    pc = src.product_category
    levels = [
        F.split_part(F.col("handle"), F.lit(PATH_SEPARATOR), F.lit(n)).alias(f"level_{n}")
        for n in range(1, CATEGORY_LEVELS + 1)
    ]
    return pc.select("id", "handle", *levels)


def product_category_levels(src: SourceTables) -> DataFrame:
    """Per product, the greatest level-1, -2 and -3 name over all its category links.

    Levels are maximised independently in binary order; links to missing
    categories are dropped.  Columns: product_id, category_level_1..3.
    """
    links = src.product_category_product.select("product_id", "product_category_id")
    paths = category_path_split(src).select(
        F.col("id").alias("product_category_id"), *[f"level_{n}" for n in range(1, CATEGORY_LEVELS + 1)]
    )
    return (
        links.join(paths, "product_category_id", "inner")
        .groupBy("product_id")
        .agg(*[F.max(f"level_{n}").alias(f"category_level_{n}") for n in range(1, CATEGORY_LEVELS + 1)])
    )


def active_variants(src: SourceTables) -> DataFrame:
    """Variants and products both without a soft delete, paired."""
    p = src.product.filter(F.col("deleted_at").isNull()).select(
        F.col("id").alias("product_id"), "ts_style", F.col("title").alias("product_title"), "created_at"
    )
    v = src.product_variant.filter(F.col("deleted_at").isNull()).select(
        F.col("id").alias("variant_id"), "product_id", F.col("title").alias("size")
    )
    return p.join(v, "product_id", "inner")


def extract_products_snapshot(src: SourceTables) -> DataFrame:
    """The raw catalogue extract: one row per active variant, values uncleaned."""
    prices = latest_base_price(src).select("variant_id", "price")
    levels = product_category_levels(src)
    # Levels join on product_id first, while the product-variant pairs are
    # still partitioned by it; the price join then repartitions once by variant.
    return (
        active_variants(src)
        .join(levels, "product_id", "left")
        .join(prices, "variant_id", "left")
        .select(
            "product_id",
            F.col("ts_style").alias("style"),
            "product_title",
            utc_wall_time(F.col("created_at")).alias("launch_date"),
            "variant_id",
            "size",
            "price",
            *[f"category_level_{n}" for n in range(1, CATEGORY_LEVELS + 1)],
        )
    )


def product_catalog(src: SourceTables) -> DataFrame:
    """The cleaned catalogue: text stripped and sentinels nulled, one row per variant."""
    return clean_table(extract_products_snapshot(src), PRODUCTS_PROFILE).select(*PRODUCT_COLUMNS)


def price_tie_groups(src: SourceTables) -> DataFrame:
    """Base-price groups of one variant and one ``created_at`` with several rows.

    ``is_winning`` marks the group that holds the variant's winning rank:
    its undated group if any, else its latest date.
    """
    rows = base_prices(src)
    groups = rows.groupBy("variant_id", "created_at").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("amount").alias("distinct_amounts")
    )
    per_variant = Window.partitionBy("variant_id")
    has_undated = F.max(F.col("created_at").isNull().cast("int")).over(per_variant) == 1
    latest = F.max("created_at").over(per_variant)
    winning = F.when(has_undated, F.col("created_at").isNull()).otherwise(F.col("created_at") == latest)
    return (
        groups.withColumn("is_winning", F.coalesce(winning, F.lit(False)))
        .filter(F.col("rows") > 1)
        .select("variant_id", "created_at", "rows", "distinct_amounts", "is_winning")
    )


def price_change_history(src: SourceTables) -> DataFrame:
    """Dated base prices per variant with the change from the previous date."""
    rows = base_prices(src).filter(F.col("created_at").isNotNull() & F.col("amount").isNotNull())
    per_time = rows.groupBy("variant_id", "created_at").agg(minor_to_major(F.max("amount")).alias("price"))
    previous = F.lag("price").over(Window.partitionBy("variant_id").orderBy("created_at"))
    return per_time.select(
        "variant_id",
        "created_at",
        "price",
        previous.alias("previous_price"),
    ).withColumn("change", (F.col("price") - F.col("previous_price")).cast("decimal(20,2)"))


def catalog_price_coverage(catalog: DataFrame) -> DataFrame:
    """Per top-level category of the catalogue: variants, priced and unpriced, price range."""
    return catalog.groupBy("category_level_1").agg(
        F.count(F.lit(1)).alias("variants"),
        F.count("price").alias("priced_variants"),
        (F.count(F.lit(1)) - F.count("price")).alias("unpriced_variants"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def orders_missing_from_catalog(src: SourceTables, facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ordered variants the catalogue lacks, with the reason and their order volume.

    reason: 'variant_deleted' when the variant row is soft-deleted, else
    'product_deleted' when its product exists and is soft-deleted, else
    'product_missing'.
    """
    ordered = (
        facts.filter(F.col("variant_id").isNotNull())
        .groupBy("variant_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"))
    )
    missing = ordered.join(catalog.select("variant_id"), "variant_id", "left_anti")
    v = src.product_variant.select(
        F.col("id").alias("variant_id"), "product_id", F.col("deleted_at").alias("variant_deleted_at")
    )
    p = src.product.select(F.col("id").alias("product_id"), F.col("deleted_at").alias("product_deleted_at"),
                           F.lit(True).alias("product_exists"))
    reason = (
        F.when(F.col("variant_deleted_at").isNotNull(), "variant_deleted")
        .when(F.col("product_exists") & F.col("product_deleted_at").isNotNull(), "product_deleted")
        .otherwise("product_missing")
    )
    return (
        missing.join(v, "variant_id", "left")
        .join(p, "product_id", "left")
        .select("variant_id", reason.alias("reason"), "lines", "quantity")
    )
