"""DuckDB SQL fragments shared by the query specifications.

Functions that represent a table return a parenthesized subquery.
"""

from pyspark.sql.types import StringType, StructType

from tillstream import schemas

PURCHASE_SELECT_LIST = ", ".join(schemas.PURCHASE_COLUMNS)
DAY_PARTITION_SELECT_LIST = "year(folder_date)::INT AS year, month(folder_date)::INT AS month, day(folder_date)::INT AS day"
EXACT_PRICE = "(CASE WHEN abs(price) < 1e16 THEN price::VARCHAR::DECIMAL(38, 2) END)"
EXACT_SPENDING = f"sum({EXACT_PRICE})"
AS_DOUBLE = "::VARCHAR::DOUBLE"
SPENDING = EXACT_SPENDING + AS_DOUBLE
EVENT_TIME_TEXT = r"""nullif(regexp_extract(
    line, ',(\d{4}-[01]\d-[0-3]\d[ \t\n\v\f\r][0-2]\d:[0-5]\d:[0-5]\d),', 1), '')"""

_IPV4_PATTERN = r"\.".join([r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"] * 4)
IS_VALID_IP = f"regexp_full_match(ip_address, '{_IPV4_PATTERN}')"


def address(expr: str = "ip_address") -> str:
    """Convert a dotted-decimal IPv4 address to an unsigned integer, or null if invalid."""
    octets = (
        f"split_part({expr}, '.', {n})::BIGINT * {256 ** (4 - n)}" for n in (1, 2, 3, 4)
    )
    return f"(CASE WHEN regexp_full_match({expr}, '{_IPV4_PATTERN}') THEN {' + '.join(octets)} END)"


def to_signed_int32(expr: str) -> str:
    return f"(({expr}) - CASE WHEN {expr} >= 2147483648 THEN 4294967296 ELSE 0 END)::BIGINT"


def format_cidr(network_address: str, prefix_length: str) -> str:
    octets = ", ".join(
        f"(({network_address}) >> {bits}) % 256" for bits in (24, 16, 8, 0)
    )
    return f"(concat_ws('.', {octets}) || '/' || {prefix_length})"


def parse_timestamp(expr: str) -> str:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""(CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
                     THEN try_cast({expr} AS TIMESTAMP) END)"""


EVENT_TIME = parse_timestamp(EVENT_TIME_TEXT)


def parse_purchase_lines(lines: str) -> str:
    """Parse every line, including blank ones, into the five purchase columns."""
    return rf"""(
    SELECT *, nullif(f[1], '') AS product_name,
           CASE WHEN regexp_full_match(f[2], '-?\d+(\.\d+)?') THEN f[2]::DOUBLE END AS price,
           {parse_timestamp("f[3]")} AS purchase_date,
           nullif(f[4], '') AS product_category, nullif(f[5], '') AS ip_address
    FROM (SELECT *, string_split(line, ',') AS f FROM {lines}))"""


LANDED_PURCHASES = f"(SELECT *, {DAY_PARTITION_SELECT_LIST} FROM {parse_purchase_lines('landed_lines')} WHERE trim(line, ' ') <> '')"
DATED_EVENTS = (
    f"(FROM {parse_purchase_lines('event_lines')} WHERE purchase_date IS NOT NULL)"
)
LANDING_EVENTS = rf"""(
SELECT *, {EVENT_TIME} AS folder_date FROM {parse_purchase_lines("event_lines")}
WHERE folder_date IS NOT NULL AND NOT regexp_matches(line, '[\r\n]'))"""
DATED_PURCHASES_WITH_VALID_IP = (
    f"(FROM purchases WHERE {IS_VALID_IP} AND purchase_date IS NOT NULL)"
)


def parse_quoted_fields(lines: str) -> str:
    """Parse each release line into a list ``f`` of unquoted fields and an ``is_header`` flag."""
    return f"""(
    SELECT line, line_id = min(line_id) OVER () AS is_header,
           [nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM {lines})"""


def release(lines: str, schema: StructType) -> str:
    """Parse a release's lines using ``schema``, skipping the header and blank lines."""
    select_exprs = (
        (
            f"f[{n}] AS {field.name}"
            if isinstance(field.dataType, StringType)
            else rf"""CASE WHEN regexp_full_match(f[{n}], '[+-]?\d+')
                  THEN try_cast(f[{n}] AS {field.dataType.simpleString()}) END AS {field.name}"""
        )
        for n, field in enumerate(schema, 1)
    )
    return f"""(SELECT {", ".join(select_exprs)} FROM {parse_quoted_fields(lines)}
                WHERE NOT is_header AND trim(line, ' ') <> '')"""


NEW_NETWORKS = release("network_lines", schemas.NETWORKS)
NEW_COUNTRIES = release("country_lines", schemas.COUNTRIES)


def parse_cidr_blocks(networks: str = "networks") -> str:
    """Add each block's ``prefix``, ``low`` and ``high`` bounds and ``canonical`` CIDR notation."""
    return rf"""(
    SELECT *, 1::BIGINT << (32 - prefix) AS size, written - written % size AS low,
           low + size - 1 AS high, {format_cidr("low", "prefix")} AS canonical
    FROM (SELECT *, {address("split_part(network, '/', 1)")} AS written,
                 CASE WHEN regexp_full_match(network, '{_IPV4_PATTERN}/(3[0-2]|[12]?\d)')
                      THEN split_part(network, '/', 2)::INT END AS prefix
          FROM {networks}))"""


def blocks(networks: str = "networks") -> str:
    """Select only the valid blocks from ``parse_cidr_blocks``."""
    return f"(FROM {parse_cidr_blocks(networks)} WHERE prefix IS NOT NULL)"


def names(countries: str = "countries") -> str:
    """Select one ``country`` for each ``geoname_id`` with a non-empty country name."""
    return f"""(SELECT geoname_id, max(country_name) AS country FROM {countries}
                WHERE country_name <> '' GROUP BY geoname_id)"""


def with_numeric_ip(purchases: str = "purchases") -> str:
    """Add each purchase's IP address as a numeric ``address`` column."""
    return f"(SELECT *, {address()} AS address FROM {purchases})"


def ip_in_range(with_ends: bool = False) -> str:
    return (
        "address BETWEEN low AND high"
        if with_ends
        else "address > low AND address < high"
    )


def with_country(
    purchases: str = "purchases",
    networks: str = "networks",
    countries: str = "countries",
    with_ends: bool = False,
) -> str:
    """Add each purchase's ``country`` by longest prefix match, or null if unmatched."""
    return f"""(
    FROM {purchases} LEFT JOIN (
        SELECT ip_address, first(country ORDER BY prefix DESC, country) AS country
        FROM {with_numeric_ip(f"(SELECT DISTINCT ip_address FROM {purchases})")}
        JOIN (FROM {blocks(networks)} JOIN {names(countries)} USING (geoname_id))
            ON {ip_in_range(with_ends)}
        GROUP BY ip_address) USING (ip_address))"""


def join_all_geo_matches(
    purchases: str = "purchases",
    networks: str = "networks",
    countries: str = "countries",
    with_ends: bool = False,
) -> str:
    """Join each purchase to every block and location pair whose range contains its IP address."""
    return f"""(
    FROM {with_numeric_ip(purchases)}
    JOIN (FROM {blocks(networks)} JOIN {countries} USING (geoname_id)) ON {ip_in_range(with_ends)})"""


GEOLOCATED_PURCHASES = f"(FROM {with_country()} WHERE country IS NOT NULL)"


def top_categories(purchases: str = "purchases", counted: str = "*") -> str:
    return f"""(
    SELECT product_category, count({counted}) AS purchases_by_category FROM {purchases}
    GROUP BY product_category ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10)"""


def top_categories_by_spending(purchases: str = "purchases") -> str:
    return f"""(
    SELECT product_category, {SPENDING} AS total_spending FROM {purchases}
    GROUP BY product_category ORDER BY {EXACT_SPENDING} DESC NULLS LAST, 1 NULLS FIRST LIMIT 10)"""


def rank_products_by_count(purchases: str = "purchases") -> str:
    return f"""(
    SELECT product_category, product_name, count(product_name) AS purchases_count,
           (rank() OVER (PARTITION BY product_category ORDER BY purchases_count DESC))::INT AS rank
    FROM {purchases} GROUP BY product_category, product_name)"""


def third_ranked_products_by_spending(purchases: str = "purchases") -> str:
    return f"""(
    SELECT product_category, product_name, {SPENDING} AS total_spending
    FROM {purchases} GROUP BY product_category, product_name
    QUALIFY 3 = rank() OVER (
        PARTITION BY product_category ORDER BY {EXACT_SPENDING} DESC NULLS LAST))"""


def top_countries(*tables: str) -> str:
    """Build the single-match country report; ``tables`` are passed to ``with_country``."""
    return f"""(
    SELECT country, {SPENDING} AS total_spending FROM {with_country(*tables)}
    WHERE country IS NOT NULL
    GROUP BY country ORDER BY {EXACT_SPENDING} DESC NULLS LAST, country LIMIT 10)"""


def top_countries_by_all_matches(*tables: str) -> str:
    """Build the all-matches country report; ``tables`` are passed to ``join_all_geo_matches``."""
    return f"""(
    SELECT coalesce(country_name, '') AS country, {SPENDING} AS spending
    FROM {join_all_geo_matches(*tables)}
    GROUP BY 1 ORDER BY {EXACT_SPENDING} DESC NULLS LAST, 1 LIMIT 10)"""
