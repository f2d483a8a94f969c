"""Validation and transformation of the geolocation reference data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    max_by,
    struct,
    when,
)

from tillstream.analytics.geolocation import count_location_names
from tillstream.functions import ipv4, wire
from tillstream.operators.address_ranges import (
    BLOCK_COLUMNS,
    with_block_ranges,
    canonical_network,
    ranges_to_blocks,
    merge_ranges,
    parse_valid_blocks,
)
from tillstream.operators.lookup import Lookup
from tillstream.schemas import NETWORKS

ATTRIBUTES = NETWORKS.names[1:]
_OUTER_BLOCK = ("outer_start", "outer_prefix")


def validate_blocks(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Check each CIDR block row for problems that would drop or double-count purchases.

    ``verdict`` is the first failed check, or ``ok`` if all checks pass.
    """
    locations = count_location_names(countries)
    duplicates = (
        parse_valid_blocks(networks)
        .groupBy(*BLOCK_COLUMNS)
        .count()
        .where(col("count") > 1)
    )
    parsed = networks.withColumns(
        dict(zip(BLOCK_COLUMNS, ipv4.parse_cidr(col("network"))))
    )
    verdict = (
        when(col("prefix").isNull(), "malformed")
        .when(col("prefix") > ipv4.NARROWEST_WITH_HOSTS, "no_hosts")
        .when(col("geoname_id").isNull(), "no_location")
        .when(col("names").isNull(), "unknown_location")
        .when(col("names") == 0, "unnamed_location")
        .when(col("count").isNotNull(), "repeated")
        .when(col("network") != canonical_network(), "not_canonical")
        .otherwise("ok")
    )
    joined = (
        Lookup(duplicates)
        .join(parsed, BLOCK_COLUMNS, "left")
        .join(locations, "geoname_id", "left")
    )
    return joined.select("network", "geoname_id", verdict.alias("verdict"))


def nested(networks: DataFrame) -> DataFrame:
    """Return blocks contained in other blocks, with their ``parent``, ``root`` and ``depth``.

    A block has at most 32 possible ancestors, so they are enumerated and matched by equi-join.
    """
    unique_blocks = (
        parse_valid_blocks(networks)
        .groupBy(*BLOCK_COLUMNS)
        .agg(F.min("geoname_id").alias("location"))
    )
    ancestor_lookup = Lookup(unique_blocks.toDF(*_OUTER_BLOCK, "outer_location"))
    start = col("block_start")
    outer_prefix = col("outer_prefix")
    candidates = (
        ancestor_lookup.rows.toDF(*BLOCK_COLUMNS, "location")
        .withColumn("outer_prefix", explode(ipv4.prefix_lengths()))
        .where(outer_prefix < col("prefix"))
        .withColumn("outer_start", ipv4.first_address(start, outer_prefix))
    )
    nested_blocks = (
        ancestor_lookup.join(candidates, _OUTER_BLOCK)
        .groupBy(*BLOCK_COLUMNS, "location")
        .agg(
            F.max(outer_prefix).alias("parent"),
            F.min(outer_prefix).alias("root"),
            count("*").cast("int").alias("depth"),
            max_by("outer_location", outer_prefix).alias("parent_location"),
        )
    )
    ancestors = (
        ipv4.format_cidr(ipv4.first_address(start, col(name)), col(name)).alias(name)
        for name in ("parent", "root")
    )
    conflict = coalesce(col("location") != col("parent_location"), lit(False))
    return nested_blocks.select(
        canonical_network(), *ancestors, "depth", conflict.alias("conflict")
    )


def aggregate_blocks(networks: DataFrame) -> DataFrame:
    """Merge each location's blocks into the fewest CIDR blocks that cover the same addresses."""
    blocks = parse_valid_blocks(networks).where(col("geoname_id").isNotNull())
    ranges = with_block_ranges(
        blocks.select("geoname_id", *BLOCK_COLUMNS).distinct(), with_ends=True
    )
    return ranges_to_blocks(merge_ranges(ranges, "geoname_id")).select(
        "geoname_id",
        canonical_network(),
        ipv4.block_size(col("prefix")).alias("addresses"),
    )


def deduplicate_blocks(networks: DataFrame) -> DataFrame:
    """Return one row per valid block, in canonical CIDR notation.

    Among duplicates, keep the row whose attributes sort first, with nulls last.
    """
    sort_key = (
        part
        for name in ATTRIBUTES
        for part in (col(name).isNull().alias(f"no_{name}"), col(name))
    )
    deduplicated = (
        parse_valid_blocks(networks)
        .groupBy(*BLOCK_COLUMNS)
        .agg(F.min(struct(*sort_key)).alias("row"))
    )
    return deduplicated.select(
        canonical_network(), *(f"row.{name}" for name in ATTRIBUTES)
    )


def diff_releases(old_release: DataFrame, new_release: DataFrame) -> DataFrame:
    """Diff two deduplicated releases, returning changed blocks with ``old`` and ``new`` values."""
    before = old_release.select("network", struct(*ATTRIBUTES).alias("old"))
    after = new_release.select("network", struct(*ATTRIBUTES).alias("new"))
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        before.join(after, "network", "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select("network", change_type.alias("change"), "old", "new")
    )


def parse_names_ignoring_quotes(country_lines: DataFrame) -> DataFrame:
    """Build the ID-to-name lookup without CSV quote handling. ``cut`` flags truncated names.

    Takes the data lines of a locations file and keeps the last line with a non-empty name per ID.
    """
    fields = wire.split_fields(col("line"))
    raw_name = get(fields, 5)
    name_record = struct(
        "line_id",
        wire.strip_quotes(raw_name).alias("country_name"),
        (raw_name.startswith('"') & ~raw_name.endswith('"')).alias("cut"),
    )
    return (
        country_lines.where(wire.strip_quotes(raw_name) != "")
        .groupBy(fields[0].alias("geoname_id"))
        .agg(F.max(name_record).alias("latest"))
        .select("geoname_id", "latest.country_name", "latest.cut")
    )
