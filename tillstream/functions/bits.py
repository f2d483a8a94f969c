"""Bitwise operations on BIGINT columns."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, call_function, lit


def power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), exponent)


def trailing_zeros(value: Column) -> Column:
    """Return the index of the lowest set bit. ``value`` must be positive."""
    return bit_count(value.bitwiseXOR(value - 1)) - 1
