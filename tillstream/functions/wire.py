"""The wire format of a purchase: ``product,price,date,category,address``.

There is no header, quoting or trimming, so every comma is a field delimiter.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

from tillstream.functions import ipv4, money, times
from tillstream.schemas import PURCHASE_COLUMNS

# The maximum price that producers may send, and the regex for a line's event time.
MAX_PRICE = 300
EVENT_TIME_PATTERN = r",(\d{4}-[01]\d-[0-3]\d\s[0-2]\d:[0-5]\d:[0-5]\d),"

BYTE_ORDER_MARK = "\ufeff"

_PRICE_PATTERN = r"^-?\d++(?:\.\d++)?\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return ltrim(line) == ""


def has_line_break(text: Column) -> Column:
    return text.contains("\n") | text.contains("\r")


def escape_leading_bom(line: Column, is_first_line: Column) -> Column:
    """Escape a leading byte order mark (BOM) so that the line round-trips through a file.

    Readers strip U+FEFF at the start of a file, so a first line that begins with it needs another.
    """
    needs_escape = is_first_line & line.startswith(BYTE_ORDER_MARK)
    return when(needs_escape, concat(lit(BYTE_ORDER_MARK), line)).otherwise(line)


def split_fields(line: Column) -> Column:
    return split(line, ",")


def get_field(fields: Column, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    text = get(fields, index)
    return when(text != "", text)


def strip_quotes(text: Column) -> Column:
    """Strip at most one leading and one trailing double quote from ``text``."""
    return regexp_replace(text, r'\A"|"\z', "")


def purchase_date(fields: Column) -> Column:
    return times.parse_date_time(get(fields, 2))


def parse_purchase_fields(fields: Column) -> dict[str, Column]:
    """Parse a split line into five typed columns. Only the fields that fail to parse are null."""
    price = get(fields, 1)
    return {
        "product_name": get_field(fields, 0),
        "price": when(price.rlike(_PRICE_PATTERN), price.cast("double")),
        "purchase_date": purchase_date(fields),
        "product_category": get_field(fields, 3),
        "ip_address": get_field(fields, 4),
    }


def build_purchases_sql(lines_table: str) -> str:
    """Build view SQL equivalent to ``parse_purchase_fields`` for a day-partitioned lines table."""
    return f"""
        SELECT nullif(get(fields, 0), '') AS product_name,
               double(if(get(fields, 1) RLIKE r'{_PRICE_PATTERN}', get(fields, 1), NULL)) AS price,
               try_cast(if(get(fields, 2) RLIKE r'{times.DATE_TIME_PATTERN}', get(fields, 2), NULL)
                        AS TIMESTAMP_NTZ) AS purchase_date,
               nullif(get(fields, 3), '') AS product_category,
               nullif(get(fields, 4), '') AS ip_address,
               int(year) AS year, int(month) AS month, int(day) AS day
        FROM (SELECT *, split(line, ',') AS fields FROM {lines_table} WHERE ltrim(line) <> '')"""


def verdict(fields: Column) -> Column:
    """Return the first validation rule that a split line fails, or ``ok``."""
    parsed = parse_purchase_fields(fields)
    return (
        when((size(fields) == 1) & is_blank(fields[0]), "blank")
        .when(size(fields) != len(PURCHASE_COLUMNS), "field_count")
        .when(parsed["product_name"].isNull(), "no_product")
        .when(parsed["price"].isNull(), "bad_price")
        .when(~parsed["price"].between(0, MAX_PRICE), "price_range")
        .when(parsed["purchase_date"].isNull(), "bad_date")
        .when(parsed["product_category"].isNull(), "no_category")
        .when(ipv4.is_valid_address(parsed["ip_address"]), "ok")
        .otherwise("bad_address")
    )


def event_time_text(line: Column) -> Column:
    """Extract the first timestamp-like string between two commas, regardless of field position."""
    return nullif(regexp_extract(line, EVENT_TIME_PATTERN, 1), lit(""))


def event_time(line: Column) -> Column:
    """Parse the event time used to partition a line; null if ``event_time_text`` is invalid."""
    return times.parse_date_time(regexp_extract(line, EVENT_TIME_PATTERN, 1))


def has_no_delimiters() -> Column:
    """Check that a purchase row's string columns contain no commas or line breaks."""
    concatenated = concat_ws("", "product_name", "product_category", "ip_address")
    return ~(concatenated.contains(",") | has_line_break(concatenated))


def format_purchase_line() -> Column:
    """Serialize a purchase row to the wire format. Nulls and invalid prices become empty fields."""
    values = (
        col("product_name"),
        money.cents_to_decimal(money.cents(col("price"))).cast("string"),
        times.format_date_time(col("purchase_date")),
        col("product_category"),
        col("ip_address"),
    )
    return concat_ws(",", *(coalesce(value, lit("")) for value in values))
