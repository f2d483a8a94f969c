"""Streaming reports, each updated incrementally in its own warehouse table.

The state holds the same aggregates as the batch reports. Rows are partially aggregated by key
before the shuffle, and data that arrives weeks late still updates the correct total.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, window, year
from pyspark.sql.streaming import StreamingQuery

from tillstream.analytics import geolocation, sales
from tillstream.analytics.buyers import ADDRESS, filter_valid_addresses
from tillstream.analytics.countries import top_countries
from tillstream.analytics.sales import CATEGORY, PRODUCT
from tillstream.functions import times
from tillstream.operators.parsing import parse_dated_purchases
from tillstream.schemas import CENTS, DAY_COLUMNS, TEXT, columns
from tillstream.sinks.tables import Batch, Warehouse
from tillstream.streaming import control

TOP_CATEGORIES_TABLE = "live_top_categories"
TOP_PRODUCTS_TABLE = "live_top_products"
TOP_COUNTRIES_TABLE = "live_top_countries"
COUNTRY_TOTALS_TABLE = "live_country_totals"
HOURLY_SALES_TABLE = "hourly_sales"
HIGH_VOLUME_IPS_TABLE = "busy_addresses"


def keep_top_categories(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the top ten categories by purchase count in ``live_top_categories``."""
    counts_df = sales.aggregate_totals(parse_dated_purchases(lines), CATEGORY).drop(
        "cents"
    )
    table = warehouse.table(
        TOP_CATEGORIES_TABLE, sales.top_categories(counts_df).schema
    )
    checkpoint = warehouse.checkpoint(TOP_CATEGORIES_TABLE)
    with control.limit_state_partitions(warehouse.spark):
        return control.overwrite_each_batch(
            counts_df, sales.top_categories, table, checkpoint, every
        )


def keep_top_products(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each category's top three products by purchase count in ``live_top_products``.

    Counts only increase, so a product can enter the top three only when its count changes. Each
    micro-batch therefore ranks just the stored top products and those that it updated.
    """

    def rerank_products(current_top_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        candidates = (
            current_top_df.drop("rank").union(updates_df).groupBy(CATEGORY, PRODUCT)
        )
        return sales.products_by_count(
            candidates.agg(F.max("purchases_count").alias("purchases"))
        )

    purchases_df = parse_dated_purchases(lines).where(col(PRODUCT).isNotNull())
    counts_df = sales.aggregate_totals(purchases_df, CATEGORY, PRODUCT).drop("cents")
    table = warehouse.table(
        TOP_PRODUCTS_TABLE, sales.products_by_count(counts_df).schema
    )
    checkpoint = warehouse.checkpoint(TOP_PRODUCTS_TABLE)
    with control.use_rocksdb_state_store(warehouse.spark):
        return control.update_each_batch(
            counts_df, rerank_products, table, checkpoint, every
        )


def keep_top_countries(
    lines: DataFrame,
    networks: DataFrame,
    countries: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top ten countries by total spend in ``live_top_countries``.

    Each micro-batch is added exactly once to ``live_country_totals``, which holds exact running
    totals for all countries.
    """
    index = geolocation.build_country_index(networks, countries)
    totals_table = warehouse.table(
        COUNTRY_TOTALS_TABLE, columns(country=TEXT, cents=CENTS)
    )
    report_table = warehouse.table(
        TOP_COUNTRIES_TABLE, top_countries(totals_table.read()).schema
    )

    def update_totals(batch_df: DataFrame, batch: Batch) -> None:
        for table in (totals_table, report_table):
            table.remove_own_leftovers()
        enriched_df = geolocation.geolocate_batch(batch_df, index).where(
            col("country").isNotNull()
        )
        delta_df = sales.aggregate_totals(enriched_df, "country").drop("purchases")
        totals_table.overwrite(
            sales.roll_up(totals_table.read().union(delta_df), "country"), batch
        )
        report_table.overwrite(top_countries(totals_table.read()))

    purchases_df = parse_dated_purchases(lines).select(ADDRESS, "price")
    return control.for_each_batch(
        purchases_df, update_totals, warehouse.checkpoint(TOP_COUNTRIES_TABLE), every
    )


def keep_hourly_sales(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain totals per clock hour and category in ``hourly_sales``, partitioned by month."""
    hourly_df = sales.aggregate_totals(
        parse_dated_purchases(lines), window("purchase_date", "1 hour"), CATEGORY
    )
    window_start = col("window.start")
    report_df = hourly_df.select(
        window_start.alias("hour_start"),
        CATEGORY,
        "purchases",
        sales.amount_spent(),
        year(window_start).alias("year"),
        month(window_start).alias("month"),
    )
    table = warehouse.table(HOURLY_SALES_TABLE, report_df.schema, ["year", "month"])
    keys = ["hour_start", CATEGORY]
    checkpoint = warehouse.checkpoint(HOURLY_SALES_TABLE)
    with control.limit_state_partitions(warehouse.spark, partitions=32):
        return control.upsert_each_batch(report_df, keys, table, checkpoint, every)


def alert_on_busy_addresses(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None, at_least: int = 10
) -> StreamingQuery:
    """Upsert alerts into ``busy_addresses`` for IPs that reach ``at_least`` purchases in a window.

    The one-hour window slides every 30 minutes. Counts only increase, so no alert is retracted.
    """
    purchases_df = filter_valid_addresses(parse_dated_purchases(lines))
    alerts_df = (
        sales.aggregate_totals(
            purchases_df, ADDRESS, window("purchase_date", "1 hour", "30 minutes")
        )
        .where(col("purchases") >= at_least)
        .select(
            ADDRESS,
            col("window.start").alias("window_start"),
            "purchases",
            sales.amount_spent(),
        )
        .withColumns(times.day_columns(col("window_start")))
    )
    table = warehouse.table(HIGH_VOLUME_IPS_TABLE, alerts_df.schema, DAY_COLUMNS)
    keys = [ADDRESS, "window_start"]
    checkpoint = warehouse.checkpoint(HIGH_VOLUME_IPS_TABLE)
    with control.use_rocksdb_state_store(warehouse.spark):
        return control.upsert_each_batch(alerts_df, keys, table, checkpoint, every)
