"""Map purchases to countries using the CIDR blocks of an IP geolocation database.

There are two matching rules. The *single-country* rule takes the longest prefix match among blocks
that have a country name and contain the address as a host. The *all-matches* rule takes every
matching pair of block and location rows, so nested blocks and duplicate rows cause fan-out. With
``with_ends``, a block's ends (its network and broadcast addresses) match as well as its hosts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillstream.analytics.sales import roll_up, aggregate_totals
from tillstream.functions import ipv4
from tillstream.operators.address_index import (
    NESTING_COLUMNS,
    AddressIndex,
    explode_blocks,
    build_nesting_index,
    with_address,
)
from tillstream.operators.address_ranges import (
    BLOCK_COLUMNS,
    with_block_ranges,
    flatten_blocks,
    merge_ranges,
    parse_valid_blocks,
)
from tillstream.operators.lookup import Lookup


def filter_named_locations(countries: DataFrame) -> DataFrame:
    """Return locations whose country name is neither null nor empty."""
    return countries.where(col("country_name") != "")


def build_country_lookup(countries: DataFrame) -> DataFrame:
    """Map each ``geoname_id`` to one ``country``, taking the lexicographically greatest name."""
    named_locations = filter_named_locations(countries)
    return named_locations.groupBy("geoname_id").agg(
        F.max("country_name").alias("country")
    )


def count_location_names(countries: DataFrame) -> DataFrame:
    """Count the non-empty country ``names`` for every known ``geoname_id``."""
    name_count = count_if(col("country_name") != "")
    return countries.groupBy("geoname_id").agg(name_count.alias("names"))


def join_locations(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Join each block row to every ``country_name`` for its ID, dropping null and unknown IDs."""
    return networks.join(countries.select("geoname_id", "country_name"), "geoname_id")


def resolve_block_countries(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Return distinct valid blocks that have a ``country``, taking the minimum name on conflict."""
    block_countries = parse_valid_blocks(networks).join(
        build_country_lookup(countries), "geoname_id"
    )
    return block_countries.groupBy(*BLOCK_COLUMNS).agg(
        F.min("country").alias("country")
    )


def build_country_index(
    networks: DataFrame, countries: DataFrame, with_ends: bool = False
) -> AddressIndex:
    """Build an index that maps each address to a single ``country``."""
    return AddressIndex(
        resolve_block_countries(networks, countries), ["country"], with_ends=with_ends
    )


def with_country(
    purchases: DataFrame,
    networks: DataFrame,
    countries: DataFrame,
    with_ends: bool = False,
) -> DataFrame:
    """Add each purchase's ``country``, or null if unmatched. The row count is preserved."""
    index = build_country_index(networks, countries, with_ends)
    return index.attach(with_address(purchases)).drop("ip_value")


def geolocate_batch(purchases: DataFrame, index: AddressIndex) -> DataFrame:
    """Like ``with_country``, but reuse an index from ``build_country_index`` across batches."""
    purchases_with_ip = with_address(purchases)
    return index.part_for(purchases_with_ip).attach(purchases_with_ip).drop("ip_value")


def aggregate_with_index(
    purchases: DataFrame,
    index: AddressIndex,
    *keys: str | Column,
    by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate totals by the purchase columns in ``by`` and the address-derived ``keys``.

    The keys may reference ``ip_value`` and the index's columns. A broadcast index is joined
    map-side. For a larger index, purchases are pre-aggregated by address, which avoids shuffling
    raw purchases and prevents skew from hot addresses such as gateways. Either way, the purchases
    are scanned once.
    """
    if index.fits_broadcast:
        return aggregate_totals(index.attach(with_address(purchases)), *by, *keys)
    address_totals = aggregate_totals(with_address(purchases), "ip_value", *by)
    return roll_up(index.attach(address_totals, skewed=False), *by, *keys)


def located(
    purchases: DataFrame,
    networks: DataFrame,
    countries: DataFrame,
    with_ends: bool = False,
) -> DataFrame:
    """Add ``country`` and drop purchases that cannot be geolocated."""
    enriched = with_country(purchases, networks, countries, with_ends)
    return enriched.where(col("country").isNotNull())


def join_blocks(
    df: DataFrame, networks: DataFrame, with_ends: bool = False
) -> DataFrame:
    """Inner join each row to every ``networks`` row whose block contains its ``ip_address``."""
    block_lookup = Lookup(parse_valid_blocks(networks))
    matched = explode_blocks(
        build_nesting_index(block_lookup.rows, with_ends).attach(with_address(df))
    )
    return block_lookup.join(matched, BLOCK_COLUMNS).drop(
        "ip_value", *NESTING_COLUMNS, *BLOCK_COLUMNS
    )


def join_all_country_matches(
    purchases: DataFrame,
    networks: DataFrame,
    countries: DataFrame,
    with_ends: bool = False,
) -> DataFrame:
    """Return one row per purchase, matching ``network`` and ``country_name`` of that network."""
    block_locations = join_locations(networks, countries).select(
        "network", "country_name"
    )
    return join_blocks(purchases, block_locations, with_ends)


def country_ranges(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the warehouse range table: each located block's first and last host, as signed ints."""
    return with_block_ranges(
        join_locations(parse_valid_blocks(networks), countries)
    ).select(
        ipv4.to_signed(col("range_start")).alias("subnet_start"),
        ipv4.to_signed(col("range_end")).alias("subnet_end"),
        "country_name",
    )


def disjoint_country_ranges(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Return maximal contiguous address ranges per country under the single-country rule."""
    ranges = flatten_blocks(resolve_block_countries(networks, countries), ["country"])
    return merge_ranges(ranges, "country").select("range_start", "range_end", "country")
