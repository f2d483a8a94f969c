"""Geolocate a stream with point-in-time lookups against versioned geolocation releases."""

import functools
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.analytics import geolocation
from tillstream.functions import times
from tillstream.operators.address_index import AddressIndex
from tillstream.operators.parsing import parse_dated_purchases
from tillstream.schemas import BIGINT, DAY, DAY_COLUMNS, INT, TEXT, WALL_CLOCK, columns
from tillstream.sinks.tables import Batch, StoredTable, Warehouse
from tillstream.streaming import control

LOCATED_BY_RELEASE_TABLE = "located_by_release"

_RELEASES_SCHEMA = columns(release=INT, name=TEXT, in_force_from=WALL_CLOCK)
_BLOCKS_SCHEMA = columns(block_start=BIGINT, prefix=INT, country=TEXT, release=INT)


def add_release(
    warehouse: Warehouse,
    name: str,
    networks: DataFrame,
    countries: DataFrame,
    effective_from: datetime | None = None,
) -> None:
    """Store a release's IP blocks with their countries, unless the release name already exists.

    The release applies from ``effective_from`` (wall-clock time, unbounded if omitted) until the
    next release. It is registered only after its blocks are committed, so a running query never
    sees a partial release.
    """
    releases_table = _get_releases_table(warehouse)
    existing_names = [row.name for row in releases_table.read().collect()]
    if name in existing_names:
        return
    release_id = lit(len(existing_names))
    blocks_df = geolocation.resolve_block_countries(networks, countries).withColumn(
        "release", release_id
    )
    _get_blocks_table(warehouse).replace_partitions(
        blocks_df, emptied=[f"release={len(existing_names)}"]
    )
    release_df = warehouse.spark.range(1, numPartitions=1).select(
        release_id, lit(name), times.timestamp_ntz_literal(effective_from)
    )
    releases_table.overwrite(releases_table.read().union(release_df))


def geolocate_by_release(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append dated purchases to ``located_by_release``, each with ``geo_release`` and ``country``.

    Each line uses the release in effect at its ``received_at``. Releases are reloaded on every
    micro-batch, but existing rows are never updated, so add a release before it takes effect.
    A line that predates all releases fails the query.
    """
    purchases_df = parse_dated_purchases(lines)
    schema = columns(columns(purchases_df.schema, geo_release=TEXT, country=TEXT), DAY)
    table = warehouse.table(LOCATED_BY_RELEASE_TABLE, schema, DAY_COLUMNS)
    received_at = col("received_at")

    @functools.lru_cache(maxsize=4)
    def get_release_index(release_id: int) -> AddressIndex:
        blocks_df = _get_blocks_table(warehouse).read([f"release={release_id}"])
        return AddressIndex(blocks_df.drop("release"), ["country"])

    def enrich_batch(batch_df: DataFrame, batch: Batch) -> None:
        min_received, max_received = batch_df.agg(
            F.min(received_at), F.max(received_at)
        ).first()
        if min_received is None or table.has_applied(batch):
            return
        releases = (
            _get_releases_table(warehouse)
            .read()
            .orderBy("in_force_from", "release")
            .collect()
        )
        start_times = [release.in_force_from or datetime.min for release in releases]
        if not start_times or min_received < start_times[0]:
            raise ValueError(f"no geolocation release is in force at {min_received}")
        enriched_dfs = []
        for release, start, end in zip(
            releases, start_times, [*start_times[1:], datetime.max]
        ):
            if start <= max_received and min_received < end:
                start_ts = times.timestamp_ntz_literal(start)
                end_ts = times.timestamp_ntz_literal(end)
                in_range_df = batch_df.where(
                    (received_at >= start_ts) & (received_at < end_ts)
                )
                enriched_df = geolocation.geolocate_batch(
                    in_range_df, get_release_index(release.release)
                )
                enriched_dfs.append(
                    enriched_df.withColumn("geo_release", lit(release.name))
                )
        enriched_df = functools.reduce(DataFrame.union, enriched_dfs)
        table.remove_own_leftovers()
        table.append(
            enriched_df.withColumns(times.day_columns(col("purchase_date"))), batch
        )

    checkpoint = warehouse.checkpoint(LOCATED_BY_RELEASE_TABLE)
    return control.for_each_batch(purchases_df, enrich_batch, checkpoint, every)


def _get_releases_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("geo_releases", _RELEASES_SCHEMA)


def _get_blocks_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("geo_release_blocks", _BLOCKS_SCHEMA, ["release"])
