"""Test streaming jobs against their SQL specifications in micro-batches, with crash recovery."""

import threading
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, assert_same_rows
from tillstream import schemas, scratch
from tillstream.jobs import load
from tillstream.jobs.refresh import refresh_reports, refresh_warehouse
from tillstream.operators.lookup import BROADCAST_BYTES
from tillstream.plans import file_steps, streams
from tillstream.schemas import DAY_COLUMNS
from tillstream.sinks.tables import StoredTable
from tillstream.sources.archive import BATCH_BYTES_KEY, read_tables, stream_table
from tillstream.streaming import ingest, releases, reports
from tillstream.streaming.control import use_rocksdb_state_store, await_termination

JOBS = {
    reports.TOP_CATEGORIES_TABLE: (
        reports.keep_top_categories,
        streams.STREAM_TOP_CATEGORIES_SQL,
    ),
    reports.TOP_PRODUCTS_TABLE: (
        reports.keep_top_products,
        streams.STREAM_TOP_PRODUCTS_SQL,
    ),
    reports.TOP_COUNTRIES_TABLE: (
        reports.keep_top_countries,
        streams.STREAM_TOP_COUNTRIES_SQL,
    ),
    reports.HOURLY_SALES_TABLE: (
        reports.keep_hourly_sales,
        streams.STREAM_HOURLY_SALES_SQL,
    ),
    reports.HIGH_VOLUME_IPS_TABLE: (
        reports.alert_on_busy_addresses,
        streams.STREAM_BUSY_ADDRESSES_SQL,
    ),
    ingest.DISTINCT_LINES_TABLE: (
        ingest.drop_resent,
        streams.STREAM_DROP_RESENT_LINES_SQL,
    ),
    ingest.LOCATED_PURCHASES: (
        ingest.locate_purchases,
        streams.STREAM_LOCATE_PURCHASES_SQL,
    ),
}
GEOLOCATION_JOBS = [reports.TOP_COUNTRIES_TABLE, ingest.LOCATED_PURCHASES]
LINE = "lantern,12.50,2019-04-04 23:59:59,Home & Garden,1.0.0.1"


@pytest.fixture
def deliver(spark, awkward_archive, tmp_path, setting):
    """Write the selected thirds of the feed, one micro-batch each, and return the stream."""
    feed = pq.read_table(f"{awkward_archive}/event_lines.parquet")
    source_dir = tmp_path / "event_lines.parquet"
    source_dir.mkdir()
    setting(BATCH_BYTES_KEY, 1)

    def write_batches(*batch_indices):
        for index in batch_indices:
            pq.write_table(feed[index::3], source_dir / f"{index}.parquet")
        return stream_table(spark, str(tmp_path), "event_lines").drop("received_at")

    return write_batches


@pytest.fixture
def run(spark, awkward_archive, warehouse):
    def run_job(table, lines_df):
        geo_tables = ("networks", "countries") if table in GEOLOCATION_JOBS else ()
        await_termination(
            JOBS[table][0](
                lines_df, *read_tables(spark, awkward_archive, *geo_tables), warehouse
            )
        )
        return warehouse.read(table).drop(*DAY_COLUMNS)

    return run_job


@pytest.mark.parametrize("table", JOBS)
def test_restart_after_post_publish_crash_is_idempotent(
    awkward_archive, deliver, run, stop_once, table
):
    stop_once(StoredTable, "_record", after_call=2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run(table, deliver(0, 1))
    assert_matches_sql(run(table, deliver(2)), JOBS[table][1], awkward_archive)


@pytest.mark.parametrize("table", GEOLOCATION_JOBS)
def test_streams_geolocate_without_broadcasting(
    awkward_archive, deliver, run, setting, table
):
    setting(BROADCAST_BYTES, 0)
    assert_matches_sql(run(table, deliver(0, 1, 2)), JOBS[table][1], awkward_archive)


def test_every_line_is_geolocated_or_quarantined(
    spark, awkward_archive, warehouse, deliver, run
):
    located_df = run(ingest.LOCATED_PURCHASES, deliver(0, 1, 2)).select("line_id")
    (feed_df,) = read_tables(spark, awkward_archive, "event_lines")
    expected_df = feed_df.join(located_df, "line_id", "anti").drop("received_at")
    assert_same_rows(warehouse.read(ingest.UNDATED_LINES), expected_df)


def test_file_sizes_account_for_every_landed_line(spark, awkward_archive):
    sizes_df = file_steps.landed_file_sizes(spark, awkward_archive)
    expected_sql = f"""SELECT year, month, day, count(*) AS line_count
                   FROM ({streams.INGEST_EVENTS_BY_DAY_SQL}) WHERE status = 'landed' GROUP BY ALL"""
    valid_df = sizes_df.where(
        "longest_file <= 700 AND files * longest_file >= line_count"
    )
    assert_matches_sql(
        valid_df.select(*DAY_COLUMNS, "line_count"), expected_sql, awkward_archive
    )


def test_running_stream_picks_up_new_geo_release(spark, warehouse, tmp_path, stop_once):
    def add_release(name, country, since=None):
        networks_df = spark.createDataFrame(
            [("1.0.0.0/24", 1)], ["network", "geoname_id"]
        )
        countries_df = spark.createDataFrame(
            [(1, country)], ["geoname_id", "country_name"]
        )
        releases.add_release(warehouse, name, networks_df, countries_df, since)

    def append_events(*days):
        rows = [(day, datetime(2019, 4, day), LINE) for day in days]
        batch_df = spark.createDataFrame(rows, schemas.EVENT_LINES).coalesce(1)
        batch_df.write.parquet(f"{tmp_path}/event_lines.parquet", mode="append")
        return stream_table(spark, str(tmp_path), "event_lines")

    add_release("old", "Arland")
    query = releases.geolocate_by_release(append_events(5), warehouse, "0 seconds")
    try:
        query.processAllAvailable()
        for country in ("Borland", "ignored"):
            add_release("new", country, since=datetime(2019, 4, 7))
        stop_once(StoredTable, "_record")
        append_events(6, 7)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            query.processAllAvailable()
    finally:
        query.stop()
    await_termination(releases.geolocate_by_release(append_events(8), warehouse))
    actual_df = warehouse.read(releases.LOCATED_BY_RELEASE_TABLE).select(
        "line_id", "geo_release", "country"
    )
    old, new = ("old", "Arland"), ("new", "Borland")
    assert_same_rows(actual_df, [(5, *old), (6, *old), (7, *new), (8, *new)])


def test_rocksdb_state_store_respects_and_restores_session_config(spark, setting):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with use_rocksdb_state_store(spark):
        assert "RocksDB" in spark.conf.get(provider_key)
    assert spark.conf.get(provider_key, None) is None
    setting(provider_key, "chosen.by.the.User")
    with use_rocksdb_state_store(spark):
        assert spark.conf.get(provider_key) == "chosen.by.the.User"
