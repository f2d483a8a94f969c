"""Parse raw text lines into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, from_csv, inline, when
from pyspark.sql.types import DataType, StringType, StructType

from tillstream.functions import wire

_INTEGER_PATTERN = r"^[+-]?\d++\z"


def with_parsed(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression only once per row.

    Predicate pushdown inlines a projected expression into the filter, which would parse the text
    again for every condition. Catalyst does not push such a filter through a generator.
    """
    return df.withColumn(col_name, array(expr)).withColumn(
        col_name, explode_outer(col_name)
    )


def with_purchase(lines: DataFrame) -> DataFrame:
    """Add the five purchase columns parsed from ``line``. Unused columns are never evaluated."""
    split_df = lines.withColumn("_fields", wire.split_fields(col("line")))
    return split_df.withColumns(wire.parse_purchase_fields(col("_fields"))).drop(
        "_fields"
    )


def parse_purchases(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the five purchase columns, dropping blank lines."""
    return with_purchase(lines.where(~wire.is_blank(col("line")))).drop("line")


def parse_dated_purchases(lines: DataFrame) -> DataFrame:
    """Parse lines like ``parse_purchases``, dropping those without a valid date."""
    columns = wire.parse_purchase_fields(col("_fields")) | {
        "purchase_date": col("_date")
    }
    dated_df = _with_fields_and_date(lines).where(col("_date").isNotNull())
    return dated_df.withColumns(columns).drop("line", "_fields", "_date")


def undated_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that ``parse_dated_purchases`` drops."""
    return (
        _with_fields_and_date(lines)
        .where(col("_date").isNull())
        .drop("_fields", "_date")
    )


def with_event_time(lines: DataFrame) -> DataFrame:
    """Add ``event_time``, null for lines without one. The line stays unchanged."""
    return with_parsed(lines, "event_time", wire.event_time(col("line")))


def split_quoted(lines: DataFrame, num_fields: int) -> DataFrame:
    """Parse the first ``num_fields`` CSV fields of each non-blank line into string columns.

    Fields may be double-quoted. Empty and missing fields are null, and whitespace is preserved.
    """
    names = [f"field_{position}" for position in range(num_fields)]
    ddl_schema = ", ".join(f"{name} STRING" for name in names)
    fields = from_csv("line", ddl_schema, {"escape": '"'})
    return lines.where(~wire.is_blank(col("line"))).select(inline(array(fields)))


def parse_release(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the data lines of a geolocation file, mapping fields to ``schema`` by position."""
    raw_df = split_quoted(lines, len(schema))
    typed_cols = (
        try_cast_text(col(name), field.dataType)
        for name, field in zip(raw_df.columns, schema)
    )
    return raw_df.select(*typed_cols).toDF(*schema.names)


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast text to a string or integer type. Malformed or out-of-range integers become null."""
    if isinstance(data_type, StringType):
        return text
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def _with_fields_and_date(lines: DataFrame) -> DataFrame:
    split_df = lines.withColumn("_fields", wire.split_fields(col("line")))
    return with_parsed(split_df, "_date", wire.purchase_date(col("_fields")))
