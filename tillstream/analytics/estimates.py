"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    to_date,
)

from tillstream.analytics.buyers import ADDRESS, filter_valid_addresses
from tillstream.analytics.sales import CATEGORY
from tillstream.analytics.trends import filter_dated_purchases
from tillstream.functions import money

# 2^14 HyperLogLog registers give a standard error of 0.8%, so 5% is six standard errors.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_SKETCHES_PER_MERGE = 256


def estimate_buyers_per_country(geolocated_purchases: DataFrame) -> DataFrame:
    """Return each country's exact purchase count and approximate count of distinct ``buyers``."""
    return geolocated_purchases.groupBy("country").agg(
        count("*").alias("purchases"),
        hll_sketch_estimate(_buyer_sketch()).alias("buyers"),
    )


def daily_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Return the purchase count and buyer HLL ``sketch`` (at most 16 KB) per category and day."""
    return (
        filter_dated_purchases(filter_valid_addresses(purchases))
        .groupBy(CATEGORY, to_date("purchase_date").alias("purchase_day"))
        .agg(count("*").alias("purchases"), _buyer_sketch().alias("sketch"))
    )


def estimate_rolling_buyers(
    daily_sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Merge daily sketches into purchase and buyer counts for each day's trailing window."""
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(CATEGORY, date_add("purchase_day", "days_later").alias("window_end"))
        .agg(
            F.sum("purchases").alias("purchases"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
            F.min("days_later").alias("days_idle"),
        )
        .where(col("days_idle") == 0)
        .drop("days_idle")
    )


def daily_price_quantiles(purchases: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 prices per day and category. Each is an observed price."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "price", [q / 100 for q in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_dated_purchases(purchases.where(money.is_finite(col("price"))))
        .groupBy(to_date("purchase_date").alias("purchase_day"), CATEGORY)
        .agg(
            count("*").alias("prices"),
            *(estimates[i].alias(f"p{q}") for i, q in enumerate(percentiles)),
        )
    )


def find_heavy_hitter_addresses(purchases: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find addresses with at least ``1 / one_in`` of all purchases.

    False positives are possible, but never below half of that threshold. Each task builds a
    frequent-items sketch, and the sketches are merged in two levels. With ten counters per
    possible heavy hitter, counts are never underestimated, and are overestimated by less than a
    third of the threshold.
    """
    num_counters = 10 * one_in
    merged = expr(f"approx_top_k_combine(sketch, {num_counters})")
    sketch = (
        filter_valid_addresses(purchases)
        .groupBy(floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(
            expr(f"approx_top_k_accumulate({ADDRESS}, {num_counters})").alias("sketch"),
            count("*").alias("total"),
        )
        # Group by a constant so empty input yields no row: Spark cannot serialise an empty merge.
        .groupBy(lit(True))
        .agg(merged.alias("sketch"), F.sum("total").alias("total"))
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    return (
        sketch.select("total", top_items)
        .where(col("count") * one_in >= col("total"))
        .select(col("item").alias(ADDRESS), col("count").alias("estimated_purchases"))
    )


def _buyer_sketch() -> Column:
    return hll_sketch_agg(ADDRESS, _HLL_LG_CONFIG_K)
