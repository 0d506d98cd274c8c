"""Exact money arithmetic.

Sources hold money as integer minor units (hundredths).  Outputs are exact
decimals with two places, rounded half away from zero.  An amount that does
not fit its output type fails the job instead of turning into NULL: the
range check raises explicitly, so the behaviour does not depend on whether
the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output types: line and order amounts fit below 10^9 major units; catalogue
# prices keep the full range of a 64-bit minor-unit amount.
AMOUNT_TYPE = "decimal(11,2)"
PRICE_TYPE = "decimal(19,2)"


def checked_decimal(value: Column, precision: int, scale: int, what: str) -> Column:
    """Round ``value`` half away from zero to ``scale`` places as decimal(precision, scale).

    Fails the job with a message naming ``what`` when the rounded value
    needs more than ``precision - scale`` integer digits.
    """
    rounded = F.round(value, scale)
    limit = F.lit(10 ** (precision - scale)).cast(f"decimal({precision - scale + 1},0)")
    return F.when(
        F.abs(rounded) >= limit,
        F.raise_error(F.concat(F.lit(f"{what} out of range: "), rounded.cast("string"))),
    ).otherwise(value.cast(f"decimal({precision},{scale})"))


def line_amount(unit_price: Column, quantity: Column) -> Column:
    """``unit_price x quantity / 100`` as decimal(11,2).

    The unit price is first read as decimal(10,2), so a price of 10^8 minor
    units or more fails, as does an amount that reaches 10^9.  NULL in
    either input gives NULL.
    """
    price = checked_decimal(unit_price, 10, 2, "unit_price")
    exact = price * quantity.cast("decimal(10,0)") / F.lit(100).cast("decimal(3,0)")
    return checked_decimal(exact, 11, 2, "line_item_amount")


def checked_line_amount(minor: Column, highest_price: Column, highest_minor: Column) -> Column:
    """``minor / 100`` as decimal(11,2), for one line that stands for several.

    Fails as ``line_amount`` would for any of them: ``highest_price`` and
    ``highest_minor`` are their greatest absolute unit price and amount.
    """
    hundred = F.lit(100).cast("decimal(3,0)")
    in_range = (checked_decimal(highest_price, 10, 2, "unit_price") >= 0) & (
        checked_decimal(highest_minor / hundred, 11, 2, "line_item_amount") >= 0
    )
    return F.when(in_range, (minor / hundred).cast(AMOUNT_TYPE))


def order_total(amount: Column, discount: Column) -> Column:
    """``(amount or 0) + (discount or 0)``, over 100, as decimal(11,2).

    The loyalty discount is added to the payment amount.  A total that
    reaches 10^9 fails the job.
    """
    minor = (F.coalesce(amount, F.lit(0)) + F.coalesce(discount, F.lit(0))).cast("decimal(20,0)")
    return checked_decimal(minor / F.lit(100).cast("decimal(3,0)"), 11, 2, "total_amount")


def minor_to_major(amount: Column) -> Column:
    """An integer minor-unit amount as an exact decimal(19,2); NULL stays NULL."""
    return (amount.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast(PRICE_TYPE)
