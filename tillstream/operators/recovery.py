"""Recover purchases from malformed lines that a plain comma split rejects or misparses.

The timestamp is the only field with an unambiguous format, so the other fields are located relative
to it. This tolerates commas in product names and thousands separators in prices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    transform,
    when,
)

from tillstream.functions import times, wire
from tillstream.operators.parsing import with_parsed
from tillstream.schemas import PURCHASE_COLUMNS

# Match a timestamp with any separator that producers use and optional fractional seconds, and a
# price with thousands separators (e.g. "-12,345,678.00") in reverse.
_LENIENT_TIME_PATTERN = r"^(\d{4}-\d\d-\d\d)[ T\t](\d\d:\d\d:\d\d)(?:\.\d++)?\z"
_REVERSED_GROUPED_PRICE_PATTERN = (
    r"^\d\d\.\d{3}(?:(?:,\d{3}(?=,))*+,\d{1,3}-?|(?:,\d{3}(?=,))++)(?=,)"
)


def recover_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, each with a ``status`` and the five purchase columns.

    A non-blank line is malformed unless it has five fields with a valid timestamp in the third. It
    is ``recovered`` if exactly one field is a timestamp, with at least two fields on each side.
    Otherwise it is ``quarantined``, and its purchase columns are null.
    """
    fields = col("_fields")
    is_valid = (size(fields) == len(PURCHASE_COLUMNS)) & wire.purchase_date(
        fields
    ).isNotNull()
    split_df = with_parsed(lines, "_fields", wire.split_fields(col("line")))
    malformed_df = split_df.where(~wire.is_blank(col("line")) & ~is_valid)

    time_candidates = transform(
        fields,
        lambda text, index: struct(
            index.alias("at"),
            times.parse_date_time(
                regexp_replace(text, _LENIENT_TIME_PATTERN, "$1 $2")
            ).alias("time"),
        ),
    )
    with_times_df = with_parsed(
        malformed_df,
        "_times",
        F.filter(time_candidates, lambda field: field.time.isNotNull()),
    )
    first_match = get("_times", 0)
    is_recoverable = (size("_times") == 1) & first_match["at"].between(
        2, size(fields) - 3
    )
    time_index = when(is_recoverable, first_match["at"])

    # Matching backwards from the timestamp finds the longest price in one pass. The comma
    # lookahead reserves the line's first field for the product name.
    prefix = array_join(F.slice(fields, 1, time_index), ",")
    grouped_price = reverse(
        regexp_extract(reverse(prefix), _REVERSED_GROUPED_PRICE_PATTERN, 0)
    )
    with_price_df = with_times_df.withColumn(
        "_price", coalesce(nullif(grouped_price, lit("")), get(fields, time_index - 1))
    )
    repaired_fields = array(
        left(prefix, length(prefix) - length("_price") - 1),
        replace("_price", lit(",")),
        when(is_recoverable, times.format_date_time(first_match["time"])),
        get(fields, time_index + 1),
        get(fields, time_index + 2),
    )
    status = when(is_recoverable, "recovered").otherwise("quarantined")
    purchase_cols = (
        expr.alias(name)
        for name, expr in wire.parse_purchase_fields(col("_mended")).items()
    )
    return with_price_df.withColumn("_mended", repaired_fields).select(
        *lines.columns, status.alias("status"), *purchase_cols
    )
