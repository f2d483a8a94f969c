"""Column expressions for timezone-naive timestamps.

Purchase timestamps have no time zone. This module avoids ``date_format`` and ``date_trunc``, which
convert through the session time zone and shift timestamps that fall in a daylight-saving gap.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    expr,
    lit,
    lpad,
    pmod,
    shiftleft,
    substring_index,
    translate,
    when,
)

DATE_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_FIELD_RADIX = 1 << 32
_BIAS = _FIELD_RADIX // 2


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain ``lit`` would assume the local time zone."""
    return lit(timestamp and timestamp.isoformat(" ")).cast("timestamp_ntz")


def parse_date_time(text: Column) -> Column:
    """Parse strictly as ``yyyy-MM-dd HH:mm:ss``; other formats and invalid values return null."""
    return when(text.rlike(DATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_date_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp, interpreted as UTC, to epoch milliseconds at second precision."""
    return (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "bigint"
    ) * 1000


def day_columns(timestamp: Column) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` partition values of a date or timestamp."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": dayofmonth(timestamp),
    }


def padded_day_columns(timestamp: Column) -> dict[str, Column]:
    """Return ``day_columns`` as the zero-padded strings used in landing partition paths."""
    widths = {"year": 4, "month": 2, "day": 2}
    return {
        name: lpad(value.cast("string"), widths[name], "0")
        for name, value in day_columns(timestamp).items()
    }


def pack_day(year: Column, month: Column, day: Column) -> Column:
    """Encode arbitrary integer year, month and day values as one order-preserving DECIMAL."""
    month_day = shiftleft(month.cast("bigint"), 32).bitwiseOR(
        day.cast("bigint") + _BIAS
    )
    return (
        year * lit(Decimal(_FIELD_RADIX**2))
        + month_day
        + lit(Decimal(_BIAS * _FIELD_RADIX))
    )


def unpack_day(packed: Column) -> dict[str, Column]:
    """Decode a ``pack_day`` value into ``year``, ``month`` and ``day``."""
    year_radix = lit(Decimal(_FIELD_RADIX**2))
    month_day = pmod(packed, year_radix)
    return {
        "year": call_function("div", packed - month_day, year_radix).cast("int"),
        "month": (call_function("div", month_day, lit(_FIELD_RADIX)) - _BIAS).cast(
            "int"
        ),
        "day": (month_day % _FIELD_RADIX - _BIAS).cast("int"),
    }


def format_day_path(timestamp: Column) -> Column:
    """Format the date as ``yyyy/MM/dd``."""
    return translate(timestamp.cast("date").cast("string"), "-", "/")
