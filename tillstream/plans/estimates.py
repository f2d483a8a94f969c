"""Fast approximate queries with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import estimates, geolocation
from tillstream.sinks.tables import Warehouse
from tillstream.sources.archive import read_table, read_tables


def approx_buyers_per_country(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the number of distinct buyer IP addresses per country, within 5%."""
    tables = read_tables(spark, archive, "purchases", "networks", "countries")
    return estimates.estimate_buyers_per_country(geolocation.located(*tables))


def approx_rolling_week_buyers(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate rolling 7-day distinct buyers per category from stored sketches, within 5%."""
    sketches = estimates.daily_buyer_sketches(read_table(spark, archive, "purchases"))
    sketch_table = Warehouse.scratch(spark).store("daily_buyer_sketches", sketches)
    return estimates.estimate_rolling_buyers(sketch_table.read())


def approx_daily_price_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate median and tail price quantiles per day and category, within 0.5% rank error."""
    return estimates.daily_price_quantiles(read_table(spark, archive, "purchases"))


def approx_heavy_addresses(spark: SparkSession, archive: str) -> DataFrame:
    """Find heavy-hitter IP addresses, such as shared gateways, with at least 0.1% of purchases."""
    return estimates.find_heavy_hitter_addresses(
        read_table(spark, archive, "purchases")
    )
