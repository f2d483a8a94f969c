"""Purchase reports by country. See ``geolocation`` for the two matching rules."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    getbit,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from tillstream.analytics import geolocation
from tillstream.analytics.geolocation import aggregate_with_index
from tillstream.analytics.sales import CATEGORY, roll_up, amount_spent, aggregate_totals
from tillstream.analytics.trends import filter_dated_purchases
from tillstream.functions import money
from tillstream.functions.bits import power_of_two
from tillstream.operators.address_index import (
    NESTING_COLUMNS,
    NO_ADDRESS,
    AddressIndex,
    explode_blocks,
    host_prefix_bits,
    build_nesting_index,
    with_address,
)
from tillstream.operators.address_ranges import (
    BLOCK_COLUMNS,
    ranges_to_blocks,
    find_enclosed_gaps,
    flatten_blocks,
    parse_valid_blocks,
)
from tillstream.operators.ranking import top_k_per_group, top_k
from tillstream.scratch import checkpoint


def country_totals(
    purchases: DataFrame,
    networks: DataFrame,
    countries: DataFrame,
    with_ends: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate totals by ``country`` and the ``by`` columns, counting a purchase at most once."""
    index = geolocation.build_country_index(networks, countries, with_ends)
    return aggregate_with_index(purchases, index, "country", by=by).where(
        col("country").isNotNull()
    )


def all_match_totals(
    purchases: DataFrame,
    networks: DataFrame,
    countries: DataFrame,
    with_ends: bool = False,
) -> DataFrame:
    """Aggregate totals by ``country``, counting every match. Unnamed locations map to ''."""
    weights = checkpoint(_count_block_matches(networks, countries))
    nesting_totals = aggregate_with_index(
        purchases, build_nesting_index(weights, with_ends), *NESTING_COLUMNS
    )
    return _weight_totals_by_matches(nesting_totals, weights)


def top_countries(
    totals_by_country: DataFrame, limit: int = 10, name: str = "total_spending"
) -> DataFrame:
    """Return the top countries by spending, given per-country totals."""
    return top_k(totals_by_country, "cents", "country", limit).select(
        "country", amount_spent(name)
    )


def compare_geolocation_rules(
    purchases: DataFrame, networks: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compare country spending under single-country (with and without ends) and all-matches rules.

    Purchases are scanned once and aggregated by *zone*: a set of addresses that every rule treats
    identically.
    """
    weights = checkpoint(_count_block_matches(networks, countries))
    zone_keys = (*NESTING_COLUMNS, "host_bits")
    host_bits = col("prefix_bits").bitwiseAND(host_prefix_bits(col("ip_value")))
    index = build_nesting_index(weights, with_ends=True)
    zone_totals = checkpoint(
        aggregate_with_index(
            purchases, index, *NESTING_COLUMNS, host_bits.alias("host_bits")
        )
    )

    zone_countries = explode_blocks(zone_totals).join(
        geolocation.resolve_block_countries(networks, countries), list(BLOCK_COLUMNS)
    )
    prefix_if_host = when(getbit("host_bits", "prefix") == 1, col("prefix"))
    longest_matches = zone_countries.groupBy(*zone_keys, "cents").agg(
        max_by("country", prefix_if_host).alias("host"),
        max_by("country", "prefix").alias("host_or_end"),
    )
    all_matches = _weight_totals_by_matches(
        zone_totals.withColumn("prefix_bits", col("host_bits")), weights
    )
    spending_by_rule = {
        "spending_one_country": longest_matches.select("host", "cents"),
        "spending_whole_blocks": longest_matches.select("host_or_end", "cents"),
        "spending_all_matches": all_matches.select("country", "cents"),
    }
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (df.toDF("country", rule) for rule, df in spending_by_rule.items()),
    )
    return (
        combined.where(col("country").isNotNull())
        .groupBy("country")
        .agg(
            *(
                money.cents_to_double(F.sum(rule)).alias(rule)
                for rule in spending_by_rule
            )
        )
    )


def spending_with_fallback(
    purchases: DataFrame, networks: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate totals by country, falling back to the registered country if a block has none."""
    country_lookup = geolocation.build_country_lookup(countries)
    registered_lookup = country_lookup.toDF(
        "registered_country_geoname_id", "registered"
    )
    candidate = struct(
        col("country").isNull().alias("is_fallback"),
        coalesce("country", "registered").alias("country"),
    )
    blocks = (
        parse_valid_blocks(networks)
        .join(country_lookup, "geoname_id", "left")
        .join(registered_lookup, "registered_country_geoname_id", "left")
        .where(coalesce("country", "registered").isNotNull())
        .groupBy(*BLOCK_COLUMNS)
        .agg(F.min(candidate).alias("choice"))
        .select(*BLOCK_COLUMNS, "choice.*")
    )
    index = AddressIndex(blocks, ["country", "is_fallback"])
    totals = aggregate_with_index(purchases, index, "country", "is_fallback")
    fallback_count = when(col("is_fallback"), col("purchases")).otherwise(0)
    return (
        totals.where(col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum(fallback_count).alias("fallback_purchases"),
            money.cents_to_double(F.sum("cents")).alias("total_spending"),
        )
    )


def continent_rollup(totals_by_country: DataFrame, countries: DataFrame) -> DataFrame:
    """Return totals at country, continent and world level, with EU spending at each level."""
    country_attributes = countries.groupBy(col("country_name").alias("country")).agg(
        coalesce(F.max("continent_name"), lit("")).alias("continent"),
        bool_or(col("is_in_european_union") == 1).alias("in_union"),
    )
    enriched = totals_by_country.join(country_attributes, "country")
    measures = (
        coalesce(F.sum("purchases"), lit(0)).alias("purchases"),
        money.cents_to_double(F.sum("cents")).alias("total_spending"),
        money.cents_to_double(F.sum(when(col("in_union"), col("cents")))).alias(
            "union_spending"
        ),
    )
    grouped = enriched.groupingSets(
        [["continent", "country"], ["continent"]], "continent", "country"
    )
    # Compute the grand total separately, since rollup() would omit it for empty input.
    totals = grouped.agg(*measures).unionByName(
        enriched.agg(*measures), allowMissingColumns=True
    )
    level = (
        when(col("country").isNotNull(), "country")
        .when(col("continent").isNotNull(), "continent")
        .otherwise("world")
    )
    return totals.select(level.alias("level"), "*")


def top_categories_per_country(
    purchases: DataFrame, networks: DataFrame, countries: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each country's top categories by purchase count, with their share of its purchases."""
    category_totals = country_totals(purchases, networks, countries, by=[CATEGORY])
    counts = category_totals.select("country", CATEGORY, "purchases")
    country_window = Window.partitionBy("country")
    share = col("purchases") / F.sum("purchases").over(country_window)
    rank = F.rank().over(country_window.orderBy(desc("purchases")))
    return counts.withColumns({"share": share, "rank": rank}).where(
        col("rank") <= limit
    )


def daily_top_countries(
    purchases: DataFrame, networks: DataFrame, countries: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top countries by spending for each purchase day."""
    dated_purchases = filter_dated_purchases(purchases).withColumn(
        "purchase_day", to_date("purchase_date")
    )
    daily_totals = country_totals(
        dated_purchases, networks, countries, by=["purchase_day"]
    )
    order = [desc_nulls_last("cents"), asc("country")]
    ranked = top_k_per_group(daily_totals, ["purchase_day"], order, limit)
    return ranked.select("purchase_day", "country", amount_spent(), "place")


def address_coverage(
    purchases: DataFrame, networks: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each country's address space size, distinct buyer count and purchase count."""
    blocks = geolocation.resolve_block_countries(networks, countries)
    address_space = (
        flatten_blocks(blocks, ["country"])
        .groupBy("country")
        .agg(F.sum(col("range_end") - col("range_start") + 1).alias("addresses"))
    )
    address_counts = with_address(purchases).groupBy("ip_value").count()
    purchase_stats = (
        AddressIndex(blocks, ["country"])
        .attach(address_counts, skewed=False)
        .groupBy("country")
        .agg(count("*").alias("buying_addresses"), F.sum("count").alias("purchases"))
    )
    return (
        address_space.join(purchase_stats, "country", "left")
        .fillna(0, ["buying_addresses", "purchases"])
        .withColumn("purchases_per_million", col("purchases") * 1e6 / col("addresses"))
    )


def count_unlocated_reasons(
    purchases: DataFrame, networks: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate all purchases by the first geolocation step they fail, or ``located`` if none."""
    checks = {
        "block_end": lit(True),
        "no_location": col("geoname_id").isNotNull(),
        "unknown_location": col("names").isNotNull(),
        "unnamed_location": col("names") > 0,
    }
    # For each step, the index stores a bitmask of the prefix lengths of the blocks that pass it.
    prefix_bit = power_of_two(col("prefix"))
    blocks = (
        parse_valid_blocks(networks)
        .join(geolocation.count_location_names(countries), "geoname_id", "left")
        .groupBy(*BLOCK_COLUMNS)
        .agg(
            *(
                F.max(when(check, prefix_bit).otherwise(0)).alias(step)
                for step, check in checks.items()
            )
        )
    )
    index = AddressIndex(blocks, summed=list(checks), with_ends=True)
    host_bits = host_prefix_bits(col("ip_value"))

    reason = when(col("ip_value") == NO_ADDRESS, "bad_address")
    reason = reason.when(col("block_end").isNull(), "no_block")
    for step in checks:
        reason = reason.when(col(step).bitwiseAND(host_bits) == 0, step)
    reason_totals = aggregate_with_index(
        purchases, index, reason.otherwise("located").alias("reason")
    )
    return reason_totals.select("reason", "purchases", amount_spent())


def inferred_country_totals(
    purchases: DataFrame, networks: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate unlocated purchases by inferred ``country``.

    A country is inferred when the nearest geolocated addresses below and above the purchase's
    address, within the same /16, both belong to it.
    """
    ranges = flatten_blocks(
        geolocation.resolve_block_countries(networks, countries), ["country"]
    )
    gaps = ranges_to_blocks(find_enclosed_gaps(ranges, "country"))
    index = AddressIndex(gaps, ["country"], with_ends=True)
    return aggregate_with_index(purchases, index, "country").where(
        col("country").isNotNull()
    )


def release_impact(
    purchases: DataFrame, old_index: AddressIndex, new_index: AddressIndex
) -> DataFrame:
    """Aggregate the purchases and spending whose country differs between two country indexes."""
    totals = aggregate_totals(with_address(purchases), "ip_value")
    totals = old_index.attach(totals, skewed=False).withColumnRenamed(
        "country", "old_country"
    )
    totals = new_index.attach(totals, skewed=False).withColumnRenamed(
        "country", "new_country"
    )
    changed = totals.where(~col("old_country").eqNullSafe(col("new_country")))
    group_keys = ("old_country", "new_country")
    return roll_up(changed, *group_keys).select(
        *group_keys, "purchases", amount_spent()
    )


def _count_block_matches(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Count the matching (block row, location row) pairs for each block and country."""
    block_locations = geolocation.join_locations(
        parse_valid_blocks(networks), countries
    )
    country = coalesce("country_name", lit("")).alias("country")
    return block_locations.groupBy(*BLOCK_COLUMNS, country).agg(
        count("*").alias("pairs")
    )


def _weight_totals_by_matches(
    nesting_totals: DataFrame, weights: DataFrame
) -> DataFrame:
    """Multiply totals by their match count, avoiding a join fan-out of the purchase rows."""
    matched = roll_up(explode_blocks(nesting_totals), *BLOCK_COLUMNS).join(
        weights, list(BLOCK_COLUMNS)
    )
    weighted = {name: col(name) * col("pairs") for name in ("purchases", "cents")}
    return roll_up(matched.withColumns(weighted), "country")
