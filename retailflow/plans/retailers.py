"""Retailers that are registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.text import clean_text
from retailflow.operators.components import connected_components
from retailflow.plans.orders import TEST_PINCODE
from retailflow.sources.tables import SourceTables

PHONE_DIGITS = 10


def duplicate_retailers(src: SourceTables) -> DataFrame:
    """Accounts that share a phone, or a name and postal code, directly or through other accounts.

    Phones count by their last ten digits, names without regard to case.
    Each account is linked to the least id with the same phone or name, never
    to all of them, so a number that thousands of accounts share gives
    thousands of links, not millions.  Test accounts are left out.
    """
    accounts = src.shop_customer.filter(F.col("ts_pincode").isNull() | (F.col("ts_pincode") != TEST_PINCODE))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.struct(F.right(digits, F.lit(PHONE_DIGITS)).alias("a"), F.lit("").alias("b")))
    name, pincode = F.lower(clean_text(F.col("first_name"))), clean_text(F.col("ts_pincode"))
    named = F.when(name.isNotNull() & pincode.isNotNull(), F.struct(name.alias("a"), pincode.alias("b")))
    marks = accounts.select("id", F.posexplode(F.array(phone, named)).alias("kind", "mark")).filter("mark IS NOT NULL")
    first = marks.groupBy("kind", "mark").agg(F.min("id").alias("first_id"))
    links = marks.join(first, ["kind", "mark"]).select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "accounts"
    )
