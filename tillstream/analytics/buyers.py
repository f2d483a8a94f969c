"""Buyer behaviour analytics, keyed by IP address.

A shared gateway can account for a large share of all purchases. To avoid skew, window functions
never run over an address's raw rows. Purchases are pre-aggregated so that the row count is bounded
by the time range rather than by traffic volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    grouping,
    lag,
    lit,
    struct,
    to_date,
    trunc,
    when,
    window,
)

from tillstream.analytics.sales import CATEGORY, PRODUCT
from tillstream.analytics.trends import filter_dated_purchases
from tillstream.functions import ipv4, money

ADDRESS = "ip_address"


def filter_valid_addresses(purchases: DataFrame) -> DataFrame:
    return purchases.where(ipv4.is_valid_address(col(ADDRESS)))


def build_profiles(purchases: DataFrame) -> DataFrame:
    """Return purchase frequency, recency, spending and product metrics for each valid address."""
    dimensions = ("purchase_day", PRODUCT, CATEGORY)
    dimension_totals = (
        filter_valid_addresses(purchases)
        .withColumn("purchase_day", to_date("purchase_date"))
        .groupingSets(
            [[ADDRESS, dimension] for dimension in dimensions], ADDRESS, *dimensions
        )
        .agg((grouping(CATEGORY) == 0).alias("by_category"), *_activity_aggregates())
    )

    def sum_category_rows(col_name: str) -> Column:
        return F.sum(when(col("by_category"), col(col_name)))

    category_sort_key = when(
        col(CATEGORY).isNotNull(), struct(-col("purchases"), CATEGORY)
    )
    return dimension_totals.groupBy(ADDRESS).agg(
        sum_category_rows("purchases").alias("purchases"),
        money.cents_to_double(sum_category_rows("cents")).alias("total_spending"),
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
        count("purchase_day").alias("active_days"),
        count(PRODUCT).alias("products"),
        F.min(category_sort_key)[CATEGORY].alias("favourite_category"),
    )


def sessionize(
    purchases: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each address's purchases into sessions, split by inactivity longer than ``gap``.

    Purchases in the same tumbling window of length ``gap`` always share a session, so sessions are
    built from pre-aggregated windows rather than from individual purchases.
    """
    time_buckets = (
        filter_dated_purchases(filter_valid_addresses(purchases))
        .groupBy(ADDRESS, window("purchase_date", _format_interval(gap)))
        .agg(*_activity_aggregates())
    )
    address_window = Window.partitionBy(ADDRESS).orderBy("first")
    is_same_session = col("first") <= lag("last").over(address_window) + lit(gap)
    return (
        time_buckets.withColumn("starts", when(is_same_session, 0).otherwise(1))
        .withColumn("session", F.sum("starts").over(address_window))
        .groupBy(ADDRESS, "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("purchases").alias("purchases"),
            money.cents_to_double(F.sum("cents")).alias("total_spending"),
        )
        .drop("session")
    )


def detect_bursts(
    purchases: DataFrame,
    lookback: timedelta = timedelta(seconds=60),
    min_purchases: int = 10,
) -> DataFrame:
    """Return addresses that reach ``min_purchases`` within ``lookback``, along with their peak.

    Each address's history is split into sliding windows that start every ``1000 * lookback`` and
    overlap by ``lookback``, so every purchase's lookback period fits entirely in one window. A
    window that covers only part of that period can only undercount, so it cannot affect the peak.
    """
    slide = lookback * 1000
    time_window = window(
        "purchase_date", _format_interval(slide + lookback), _format_interval(slide)
    )
    counts_by_timestamp = (
        filter_dated_purchases(filter_valid_addresses(purchases))
        .select(ADDRESS, "purchase_date", time_window["start"].alias("stretch"))
        .groupBy(ADDRESS, "stretch", "purchase_date")
        .count()
    )

    def cumulative_count(bound: str) -> Column:
        return expr(
            f"coalesce(sum(count) OVER (PARTITION BY {ADDRESS}, stretch ORDER BY purchase_date "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {bound}), 0)"
        )

    rolling_count = cumulative_count("CURRENT ROW") - cumulative_count(
        f"INTERVAL {_format_interval(lookback)} PRECEDING"
    )
    has_full_lookback = col("purchase_date") >= col("stretch") + lit(lookback)
    peak_sort_key = struct((-col("load")).alias("drop"), "purchase_date")
    return (
        counts_by_timestamp.withColumn("load", rolling_count)
        .groupBy(ADDRESS)
        .agg(
            F.min(when(col("load") >= min_purchases, peak_sort_key)).alias("peak"),
            F.sum(when(has_full_lookback, col("count"))).alias("purchases"),
        )
        .where(col("peak").isNotNull())
        .select(
            ADDRESS,
            (-col("peak.drop")).alias("peak_purchases"),
            col("peak.purchase_date").alias("peak_at"),
            "purchases",
        )
    )


def weekly_retention(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention of addresses by first-purchase cohort. Weeks start on Monday."""
    week = col("week")
    cohort_week = col("cohort_week")
    cohort_activity = (
        filter_dated_purchases(filter_valid_addresses(purchases))
        .select(ADDRESS, trunc(to_date("purchase_date"), "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min(week).over(Window.partitionBy(ADDRESS)))
        .groupBy(
            cohort_week,
            (datediff(week, cohort_week) / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("addresses"))
    )
    cohort_size = F.max("addresses").over(Window.partitionBy(cohort_week))
    return cohort_activity.withColumn("retention", col("addresses") / cohort_size)


def _activity_aggregates() -> list[Column]:
    return [
        count("*").alias("purchases"),
        money.total_cents(col("price")).alias("cents"),
        F.min("purchase_date").alias("first"),
        F.max("purchase_date").alias("last"),
    ]


def _format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} microseconds"
