"""Run the streaming jobs until the archived feed is fully consumed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.plans import terms
from tillstream.schemas import COUNTRIES, DAY_COLUMNS, NETWORKS
from tillstream.sinks.tables import Warehouse
from tillstream.sources.archive import read_tables, stream_table
from tillstream.sources.landed import read_keyed_days
from tillstream.sources.release import parse_archived
from tillstream.streaming import ingest, releases, reports
from tillstream.streaming.control import await_termination

RELEASE_SWITCH = datetime(2019, 4, 4)


def _create_feed_and_warehouse(
    spark: SparkSession, archive: str
) -> tuple[DataFrame, Warehouse]:
    return stream_table(spark, archive, "event_lines").drop(
        "received_at"
    ), Warehouse.scratch(spark)


def ingest_events_by_day(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the feed into day partitions and return every line with its status and partition."""
    lines, warehouse = _create_feed_and_warehouse(spark, archive)
    await_termination(ingest.land_by_day(lines, warehouse, load=False))
    landed = read_keyed_days(spark, warehouse.path(ingest.LANDED))
    rejected = warehouse.read(ingest.REJECTED_TABLE)
    return landed.select(
        "line", lit("landed").alias("status"), *DAY_COLUMNS
    ).unionByName(
        rejected.select("line", lit("rejected").alias("status")),
        allowMissingColumns=True,
    )


INGEST_EVENTS_BY_DAY_SQL = rf"""
SELECT line, if(folder_date IS NULL, 'rejected', 'landed') AS status, {terms.DAY_PARTITION_SELECT_LIST}
FROM (SELECT line, if(regexp_matches(line, '[\r\n]'), NULL, {terms.EVENT_TIME}) AS folder_date
      FROM event_lines)"""


def stream_locate_purchases(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the feed into a typed purchases table enriched with a country column."""
    lines, warehouse = _create_feed_and_warehouse(spark, archive)
    networks, countries = read_tables(spark, archive, "networks", "countries")
    await_termination(ingest.locate_purchases(lines, networks, countries, warehouse))
    return warehouse.read(ingest.LOCATED_PURCHASES).drop(*DAY_COLUMNS)


STREAM_LOCATE_PURCHASES_SQL = f"""
SELECT line_id, {terms.PURCHASE_SELECT_LIST}, country FROM {terms.with_country(terms.DATED_EVENTS)}"""


def stream_locate_with_new_release(
    spark: SparkSession, archive: str, cutover_time: datetime = RELEASE_SWITCH
) -> DataFrame:
    """Geolocate the feed, switching from the stored release to the new one at ``cutover_time``."""
    warehouse = Warehouse.scratch(spark)
    releases.add_release(
        warehouse, "old", *read_tables(spark, archive, "networks", "countries")
    )
    raw_tables = read_tables(spark, archive, "network_lines", "country_lines")
    networks, countries = map(parse_archived, raw_tables, (NETWORKS, COUNTRIES))
    releases.add_release(warehouse, "new", networks, countries, cutover_time)
    await_termination(
        releases.geolocate_by_release(
            stream_table(spark, archive, "event_lines"), warehouse
        )
    )
    return warehouse.read(releases.LOCATED_BY_RELEASE_TABLE).drop(*DAY_COLUMNS)


def _build_release_lookup_sql(release: str, comparison_op: str, *tables: str) -> str:
    events = f"(FROM {terms.DATED_EVENTS} WHERE received_at {comparison_op} '{RELEASE_SWITCH}')"
    return f"""SELECT line_id, received_at, {terms.PURCHASE_SELECT_LIST}, '{release}' AS geo_release, country
               FROM {terms.with_country(events, *tables)}"""


STREAM_LOCATE_WITH_NEW_RELEASE_SQL = f"""
{_build_release_lookup_sql("old", "<")}
UNION ALL {_build_release_lookup_sql("new", ">=", terms.NEW_NETWORKS, terms.NEW_COUNTRIES)}"""


def stream_deduplicate_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the feed's lines, regardless of how late a duplicate arrives."""
    lines, warehouse = _create_feed_and_warehouse(spark, archive)
    await_termination(ingest.drop_resent(lines, warehouse))
    return warehouse.read(ingest.DISTINCT_LINES_TABLE).drop(*DAY_COLUMNS)


STREAM_DROP_RESENT_LINES_SQL = f"""
SELECT DISTINCT line, {terms.EVENT_TIME} AS event_time
FROM event_lines WHERE event_time IS NOT NULL"""


def stream_top_categories(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain the top ten categories by purchase count."""
    lines, warehouse = _create_feed_and_warehouse(spark, archive)
    await_termination(reports.keep_top_categories(lines, warehouse))
    return warehouse.read(reports.TOP_CATEGORIES_TABLE)


STREAM_TOP_CATEGORIES_SQL = f"FROM {terms.top_categories(terms.DATED_EVENTS)}"


def stream_top_products(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain each category's top three products by purchase count."""
    lines, warehouse = _create_feed_and_warehouse(spark, archive)
    await_termination(reports.keep_top_products(lines, warehouse))
    return warehouse.read(reports.TOP_PRODUCTS_TABLE)


STREAM_TOP_PRODUCTS_SQL = f"""
FROM {terms.rank_products_by_count(terms.DATED_EVENTS)} WHERE rank <= 3 AND product_name IS NOT NULL"""


def stream_top_countries(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain the top ten countries by spending."""
    lines, warehouse = _create_feed_and_warehouse(spark, archive)
    networks, countries = read_tables(spark, archive, "networks", "countries")
    await_termination(reports.keep_top_countries(lines, networks, countries, warehouse))
    return warehouse.read(reports.TOP_COUNTRIES_TABLE)


STREAM_TOP_COUNTRIES_SQL = f"FROM {terms.top_countries(terms.DATED_EVENTS)}"


def stream_hourly_sales(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain hourly totals per category, updating past hours as late data arrives."""
    lines, warehouse = _create_feed_and_warehouse(spark, archive)
    await_termination(reports.keep_hourly_sales(lines, warehouse))
    return warehouse.read(reports.HOURLY_SALES_TABLE).drop(*DAY_COLUMNS)


STREAM_HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', purchase_date) AS hour_start, product_category, count(*) AS purchases,
       {terms.SPENDING} AS total_spending
FROM {terms.DATED_EVENTS} GROUP BY ALL"""


def stream_high_volume_ips(spark: SparkSession, archive: str) -> DataFrame:
    """Alert on IPs with at least ten purchases in an hour, even if the events arrive days apart."""
    lines, warehouse = _create_feed_and_warehouse(spark, archive)
    await_termination(reports.alert_on_busy_addresses(lines, warehouse))
    return warehouse.read(reports.HIGH_VOLUME_IPS_TABLE).drop(*DAY_COLUMNS)


STREAM_BUSY_ADDRESSES_SQL = f"""
SELECT ip_address,
       time_bucket(INTERVAL 30 MINUTE, purchase_date) - to_minutes(back) AS window_start,
       count(*) AS purchases, {terms.SPENDING} AS total_spending
FROM (SELECT *, unnest([0, 30]) AS back FROM {terms.DATED_EVENTS} WHERE {terms.IS_VALID_IP})
GROUP BY ALL HAVING count(*) >= 10"""
