"""Exact monetary aggregation.

Prices are stored as doubles, whose sums depend on row order. Totals are therefore computed and
compared in integer cents, and converted back to doubles only for output.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, when

PRICE_UPPER_BOUND = 1e16
_FAST_PATH_UPPER_BOUND = 1e9
_LIMB_BASE = 1 << 30


def cents(price: Column) -> Column:
    """Round a price half-up to integer cents; null unless it is finite with magnitude below 1e16."""
    rounded_cents = rint(price * 100)
    # Fast path: nearly every price already has two decimal places and can skip the DECIMAL cast.
    use_fast_path = (F.abs(price) < _FAST_PATH_UPPER_BOUND) & (
        rounded_cents / 100 == price
    )
    return when(use_fast_path, rounded_cents.cast("bigint")).when(
        F.abs(price) < PRICE_UPPER_BOUND,
        (price.cast("decimal(19,2)") * 100).cast("bigint"),
    )


def total_cents(price: Column) -> Column:
    """Aggregate valid prices into an exact sum in cents, or null if there are none.

    High and low bits are summed as separate BIGINTs and combined once per group. This is several
    times faster than a DECIMAL sum and, unlike a single BIGINT, won't overflow on a few outliers.
    """
    price_cents = cents(price)
    low = price_cents % _LIMB_BASE
    high = call_function("div", price_cents, lit(_LIMB_BASE))
    return (F.sum(high).cast("decimal(19,0)") * _LIMB_BASE + F.sum(low)).cast(
        "decimal(38,0)"
    )


def cents_to_decimal(amount_cents: Column) -> Column:
    """Convert cents to a DECIMAL amount with two decimal places."""
    return amount_cents.cast("decimal(35,0)") * lit(Decimal("0.01"))


def cents_to_double(amount_cents: Column) -> Column:
    """Convert cents to a currency amount, rounded to the nearest double."""
    return cents_to_decimal(amount_cents).cast("double")


def spending(price: Column) -> Column:
    """Aggregate valid prices into an exact sum and return it as a double."""
    return cents_to_double(total_cents(price))


def is_finite(price: Column) -> Column:
    return F.abs(price) < float("inf")
