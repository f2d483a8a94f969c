"""Queries on purchase geolocation and spending by country."""

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.analytics import countries, geolocation, sales
from tillstream.concurrency import run_concurrently
from tillstream.plans import terms
from tillstream.sources.archive import read_table, read_tables
from tillstream.sources.release import parse_archived


def _read_geodata(spark: SparkSession, archive: str) -> list[DataFrame]:
    return read_tables(spark, archive, "networks", "countries")


def _read_inputs(spark: SparkSession, archive: str) -> list[DataFrame]:
    return read_tables(spark, archive, "purchases", "networks", "countries")


def top_countries(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten countries by spending, attributing each purchase to at most one."""
    return countries.top_countries(
        countries.country_totals(*_read_inputs(spark, archive))
    )


TOP_COUNTRIES_SQL = f"FROM {terms.top_countries()}"


def top_countries_all(spark: SparkSession, archive: str) -> DataFrame:
    """Build the warehouse top-ten country report, counting a purchase once per matching block."""
    totals_df = countries.all_match_totals(*_read_inputs(spark, archive))
    return countries.top_countries(totals_df, name="spending")


TOP_COUNTRIES_ALL_SQL = f"FROM {terms.top_countries_by_all_matches()}"


def compare_country_reports(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each country's spending under the three geolocation matching rules."""
    return countries.compare_geolocation_rules(*_read_inputs(spark, archive))


COMPARE_COUNTRY_REPORTS_SQL = f"""
FROM (SELECT country, {terms.SPENDING} AS spending_one_country FROM {terms.GEOLOCATED_PURCHASES} GROUP BY ALL)
FULL JOIN (
    SELECT country, {terms.SPENDING} AS spending_whole_blocks
    FROM {terms.with_country(with_ends=True)}
    WHERE country IS NOT NULL GROUP BY ALL) USING (country)
FULL JOIN (
    SELECT coalesce(country_name, '') AS country, {terms.SPENDING} AS spending_all_matches
    FROM {terms.join_all_geo_matches()} GROUP BY ALL) USING (country)"""


def lookup_ip_country(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each purchase with a single country, or null if there is no match."""
    return geolocation.with_country(*_read_inputs(spark, archive)).drop(
        *schemas.DAY_COLUMNS
    )


LOOKUP_IP_COUNTRY_SQL = (
    f"SELECT {terms.PURCHASE_SELECT_LIST}, country FROM {terms.with_country()}"
)


def ip_range_matches(spark: SparkSession, archive: str) -> DataFrame:
    """Join purchases to every geolocated block whose host range contains their IP address."""
    return geolocation.join_all_country_matches(*_read_inputs(spark, archive)).select(
        "product_name",
        "price",
        "purchase_date",
        "ip_address",
        "network",
        "country_name",
    )


IP_RANGE_MATCHES_SQL = f"""
SELECT product_name, price, purchase_date, ip_address, network, country_name
FROM {terms.join_all_geo_matches()}"""


def country_ranges(spark: SparkSession, archive: str) -> DataFrame:
    """Build the lookup table that maps each block's host range to a country name."""
    return geolocation.country_ranges(*_read_geodata(spark, archive))


COUNTRY_RANGES_SQL = f"""
SELECT {terms.to_signed_int32("low + 1")} AS subnet_start, {terms.to_signed_int32("high - 1")} AS subnet_end,
       country_name
FROM {terms.blocks()} JOIN countries USING (geoname_id) WHERE prefix <= 30"""


def disjoint_country_ranges(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten the geolocation data into disjoint IP ranges with one country each."""
    return geolocation.disjoint_country_ranges(*_read_geodata(spark, archive))


DISJOINT_COUNTRY_RANGES_SQL = f"""
WITH named AS (FROM {terms.blocks()} JOIN {terms.names()} USING (geoname_id)),
pieces AS (
    SELECT address, lead(address) OVER (ORDER BY address) - 1 AS piece_end
    FROM (SELECT DISTINCT unnest([low + 1, high]) AS address FROM named)),
owned AS (
    SELECT address, piece_end, first(country ORDER BY prefix DESC, country) AS country
    FROM pieces JOIN named ON {terms.ip_in_range()} GROUP BY address, piece_end)
SELECT min(address) AS range_start, max(piece_end) AS range_end, country
FROM (SELECT *, piece_end - sum(piece_end - address + 1)
                            OVER (PARTITION BY country ORDER BY address) AS skipped FROM owned)
GROUP BY country, skipped"""


def country_address_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each country's buyer and purchase counts with the size of its IP address space."""
    return countries.address_coverage(*_read_inputs(spark, archive))


COUNTRY_ADDRESS_COVERAGE_SQL = f"""
SELECT country, addresses, count(DISTINCT ip_address) AS buying_addresses,
       count(ip_address) AS purchases, count(ip_address) * 1e6 / addresses AS purchases_per_million
FROM (SELECT country, sum(range_end - range_start + 1)::BIGINT AS addresses
      FROM ({DISJOINT_COUNTRY_RANGES_SQL}) GROUP BY country)
LEFT JOIN {terms.GEOLOCATED_PURCHASES} USING (country)
GROUP BY country, addresses"""


def country_spending_with_fallback(spark: SparkSession, archive: str) -> DataFrame:
    """Sum spending per country, using the registered country for blocks with no country name."""
    return countries.spending_with_fallback(*_read_inputs(spark, archive))


COUNTRY_SPENDING_WITH_FALLBACK_SQL = f"""
WITH named AS (
    SELECT low, high, prefix, own.country IS NULL AS is_fallback,
           coalesce(own.country, registered.country) AS country
    FROM {terms.blocks()} b
    LEFT JOIN {terms.names()} own ON own.geoname_id = b.geoname_id
    LEFT JOIN {terms.names()} registered ON registered.geoname_id = registered_country_geoname_id),
placed AS (
    FROM {terms.with_numeric_ip("(SELECT DISTINCT ip_address FROM purchases)")}
    JOIN named ON {terms.ip_in_range()} WHERE country IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ip_address ORDER BY prefix DESC, is_fallback, country))
SELECT country, count(*) AS purchases, count(*) FILTER (is_fallback) AS fallback_purchases,
       {terms.SPENDING} AS total_spending
FROM purchases JOIN placed USING (ip_address) GROUP BY country"""


def continent_spending_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up spending to country, continent and world level, each with an EU subtotal."""
    totals_df = countries.country_totals(*_read_inputs(spark, archive))
    return countries.continent_rollup(
        totals_df, read_table(spark, archive, "countries")
    )


CONTINENT_SPENDING_ROLLUP_SQL = f"""
SELECT ['country', 'continent', NULL, 'world'][grouping(continent, country) + 1] AS level,
       continent, country, count(*) AS purchases, {terms.SPENDING} AS total_spending,
       ({terms.EXACT_SPENDING} FILTER (in_union)){terms.AS_DOUBLE} AS union_spending
FROM {terms.GEOLOCATED_PURCHASES} JOIN (
    SELECT country_name AS country, coalesce(max(continent_name), '') AS continent,
           bool_or(is_in_european_union = 1) AS in_union
    FROM countries GROUP BY ALL) USING (country)
GROUP BY ROLLUP (continent, country)"""


def top_categories_per_country(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top three categories by purchase count in each country."""
    return countries.top_categories_per_country(*_read_inputs(spark, archive))


TOP_CATEGORIES_PER_COUNTRY_SQL = f"""
SELECT country, product_category, count(*) AS purchases,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share,
       (rank() OVER (PARTITION BY country ORDER BY count(*) DESC))::INT AS rank
FROM {terms.GEOLOCATED_PURCHASES} GROUP BY country, product_category QUALIFY rank <= 3"""


def daily_top_countries(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten countries by spending for each day."""
    return countries.daily_top_countries(*_read_inputs(spark, archive))


DAILY_TOP_COUNTRIES_SQL = f"""
SELECT purchase_date::DATE AS purchase_day, country, {terms.SPENDING} AS total_spending,
       (row_number() OVER (PARTITION BY purchase_day
                           ORDER BY {terms.EXACT_SPENDING} DESC NULLS LAST, country))::INT AS place
FROM {terms.GEOLOCATED_PURCHASES} WHERE purchase_date IS NOT NULL
GROUP BY purchase_day, country QUALIFY place <= 10"""


def unlocated_purchase_reasons(spark: SparkSession, archive: str) -> DataFrame:
    """Break down the purchases and spending excluded from the country report by reason."""
    return countries.count_unlocated_reasons(*_read_inputs(spark, archive))


UNLOCATED_PURCHASE_REASONS_SQL = f"""
WITH reasons AS (
    SELECT ip_address,
           CASE WHEN count(low) = 0 THEN 'no_block'
                WHEN count(*) FILTER ({terms.ip_in_range()}) = 0 THEN 'block_end'
                WHEN count(b.geoname_id) FILTER ({terms.ip_in_range()}) = 0 THEN 'no_location'
                WHEN count(c.geoname_id) FILTER ({terms.ip_in_range()}) = 0 THEN 'unknown_location'
                WHEN count(*) FILTER ({terms.ip_in_range()} AND country_name <> '') = 0
                    THEN 'unnamed_location'
                ELSE 'located' END AS reason
    FROM (SELECT DISTINCT ip_address, address FROM {terms.with_numeric_ip()} WHERE address IS NOT NULL)
    LEFT JOIN {terms.blocks()} b ON {terms.ip_in_range(with_ends=True)}
    LEFT JOIN countries c ON b.geoname_id = c.geoname_id
    GROUP BY ip_address)
SELECT coalesce(reason, 'bad_address') AS reason, count(*) AS purchases,
       {terms.SPENDING} AS total_spending
FROM purchases LEFT JOIN reasons USING (ip_address) GROUP BY 1"""


def country_spending_in_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Sum the unmatched spending each country would gain by filling gaps between its blocks."""
    inferred_totals_df = countries.inferred_country_totals(
        *_read_inputs(spark, archive)
    )
    return inferred_totals_df.select("country", "purchases", sales.amount_spent())


COUNTRY_SPENDING_IN_GAPS_SQL = f"""
WITH ranges AS ({DISJOINT_COUNTRY_RANGES_SQL})
SELECT below.country, count(*) AS purchases, {terms.SPENDING} AS total_spending
FROM {terms.with_numeric_ip()}
ASOF JOIN ranges below ON address >= below.range_start
ASOF JOIN ranges above ON address < above.range_start
WHERE address > below.range_end AND below.country = above.country
    AND below.range_end >> 16 = above.range_start >> 16
GROUP BY 1"""


def geodata_release_impact(spark: SparkSession, archive: str) -> DataFrame:
    """Sum the spending that the next geolocation release would reassign between countries."""
    network_lines, country_lines = read_tables(
        spark, archive, "network_lines", "country_lines"
    )
    new_networks = parse_archived(network_lines, schemas.NETWORKS)
    new_countries = parse_archived(country_lines, schemas.COUNTRIES)
    old_index, new_index = run_concurrently(
        spark,
        lambda: geolocation.build_country_index(*_read_geodata(spark, archive)),
        lambda: geolocation.build_country_index(new_networks, new_countries),
    )
    return countries.release_impact(
        read_table(spark, archive, "purchases"), old_index, new_index
    )


_WITH_OLD_COUNTRY = (
    f"(SELECT ip_address, price, country AS old_country FROM {terms.with_country()})"
)

GEODATA_RELEASE_IMPACT_SQL = f"""
SELECT old_country, country AS new_country, count(*) AS purchases,
       {terms.SPENDING} AS total_spending
FROM {terms.with_country(_WITH_OLD_COUNTRY, terms.NEW_NETWORKS, terms.NEW_COUNTRIES)}
WHERE old_country IS DISTINCT FROM country GROUP BY ALL"""
