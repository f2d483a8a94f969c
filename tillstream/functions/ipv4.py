"""BIGINT arithmetic for IPv4 addresses and CIDR blocks.

Joins use unsigned values, which preserve address order. ``convert_ip`` and the two
``subnet_range`` functions return the signed 32-bit representation used by the warehouse tables.
A block's *hosts* exclude its first (network) and last (broadcast) address.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    split,
    substring_index,
    when,
)

from tillstream.functions.bits import power_of_two

ADDRESS_BITS = 32
ADDRESS_COUNT = 1 << ADDRESS_BITS
NARROWEST_WITH_HOSTS = 30

_OCTET = "(?:1[0-9]{0,2}|2[0-4][0-9]|25[0-5]|[2-9][0-9]?|0)"
ADDRESS_PATTERN = "[.]".join([_OCTET] * 4)
BLOCK_PATTERN = f"{ADDRESS_PATTERN}/(?:3[0-2]|[12]?[0-9])"


def is_valid_address(text: Column) -> Column:
    """Check for exactly four dot-separated octets from 0 to 255, with no leading zeros."""
    return text.rlike(rf"^{ADDRESS_PATTERN}\z")


def is_valid_cidr(text: Column) -> Column:
    """Check for a valid address followed by a slash and a prefix length from 0 to 32."""
    return text.rlike(rf"^{BLOCK_PATTERN}\z")


def parse_address(text: Column) -> Column:
    """Parse a dotted-decimal address to an unsigned integer, or null if it is invalid."""
    # An escaped single character takes Java's fast path and is not compiled as a regex.
    octets = split(when(is_valid_address(text), text), r"\.")
    a, b, c, d = (octets[index].cast("bigint") for index in range(4))
    return ((a * 256 + b) * 256 + c) * 256 + d


def format_address(number: Column) -> Column:
    """Format an unsigned address in dotted-decimal notation."""
    octets = (shiftright(number, bits).bitwiseAND(255) for bits in (24, 16, 8, 0))
    dotted = concat_ws(".", *(octet.cast("string") for octet in octets))
    return when(number.isNotNull(), dotted)


def to_signed(number: Column) -> Column:
    """Convert an unsigned address to a signed 32-bit value; 128.0.0.0 and above are negative."""
    return shiftright(shiftleft(number, ADDRESS_BITS), ADDRESS_BITS)


def block_size(prefix: Column) -> Column:
    """Return the number of addresses in a CIDR block, including network and broadcast."""
    return power_of_two(ADDRESS_BITS - prefix)


def first_address(number: Column, prefix: Column) -> Column:
    """Return the first (network) address for the given address and prefix length."""
    return number.bitwiseAND(-block_size(prefix))


def last_address(number: Column, prefix: Column) -> Column:
    """Return the last (broadcast) address for the given address and prefix length."""
    return number.bitwiseOR(block_size(prefix) - 1)


def prefix_lengths() -> Column:
    """Return a constant array of prefix lengths 0 to 32, for use with ``explode``."""
    return sequence(lit(0), lit(ADDRESS_BITS))


def parse_cidr(text: Column) -> tuple[Column, Column]:
    """Parse a CIDR block into its network address and prefix length, both null if invalid."""
    prefix = when(is_valid_cidr(text), substring_index(text, "/", -1).cast("int"))
    return first_address(parse_address(substring_index(text, "/", 1)), prefix), prefix


def format_cidr(start: Column, prefix: Column) -> Column:
    """Format a network address and prefix length in canonical CIDR notation."""
    return concat(format_address(start), lit("/"), prefix.cast("string"))


def convert_ip(text: Column, strict: bool = False) -> Column:
    """Convert an address to a signed value. Malformed input returns null, or raises if ``strict``.

    Nulls and empty strings are treated as missing and return null in both modes.
    """
    number = to_signed(parse_address(text))
    if not strict:
        return number
    parse_error = raise_error(concat(lit("not an IPv4 address: "), text))
    return coalesce(number, when(text != "", parse_error))


def subnet_range_start(cidr: Column) -> Column:
    """Return a block's first host as a signed value, or 0 for /31 and /32, which have no hosts."""
    start, prefix = parse_cidr(cidr)
    return when(prefix > NARROWEST_WITH_HOSTS, 0).otherwise(to_signed(start + 1))


def subnet_range_end(cidr: Column) -> Column:
    """Return a block's last host as a signed value, or 0 for /31 and /32, which have no hosts."""
    start, prefix = parse_cidr(cidr)
    last_host = last_address(start, prefix) - 1
    return when(prefix > NARROWEST_WITH_HOSTS, 0).otherwise(to_signed(last_host))


def in_subnet(cidr: Column, address: Column) -> Column:
    """Check whether an address is a host in ``cidr``. Malformed input returns false, never null."""
    start, prefix = parse_cidr(cidr)
    is_host = parse_address(address).between(start + 1, last_address(start, prefix) - 1)
    return coalesce(is_host, lit(False))


def register_sql_functions(spark: SparkSession, database: str | None = None) -> None:
    """Register ``convert_ip``, ``subnet_range_start`` and ``subnet_range_end`` as SQL functions.

    They are session-scoped unless ``database`` is given, in which case they persist in the catalog.
    Catalyst inlines SQL functions, so a call costs no more than the equivalent column expression.
    """

    def parse_address_sql(expr: str) -> str:
        octets = (
            rf"split(if({expr} RLIKE r'^{ADDRESS_PATTERN}\z', {expr}, NULL), r'\.')"
        )
        return " + ".join(
            f"bigint({octets}[{index}]) * {256 ** (3 - index)}" for index in range(4)
        )

    def to_signed_sql(expr: str) -> str:
        return f"shiftright(shiftleft({expr}, {ADDRESS_BITS}), {ADDRESS_BITS})"

    prefix = rf"if(text RLIKE r'^{BLOCK_PATTERN}\z', int(substring_index(text, '/', -1)), NULL)"
    address = parse_address_sql("substring_index(text, '/', 1)")
    host_mask = f"(shiftleft(1L, {ADDRESS_BITS} - {prefix}) - 1)"

    def build_host_sql(expr: str) -> str:
        return f"if({prefix} > {NARROWEST_WITH_HOSTS}, 0L, {to_signed_sql(expr)})"

    function_bodies = {
        "convert_ip": to_signed_sql(parse_address_sql("text")),
        "subnet_range_start": build_host_sql(f"(({address}) & ~{host_mask}) + 1"),
        "subnet_range_end": build_host_sql(f"(({address}) | {host_mask}) - 1"),
    }
    for name, body in function_bodies.items():
        function = (
            f"FUNCTION `{database}`.{name}"
            if database
            else f"TEMPORARY FUNCTION {name}"
        )
        spark.sql(
            f"CREATE OR REPLACE {function}(text STRING) RETURNS BIGINT RETURN {body}"
        )
