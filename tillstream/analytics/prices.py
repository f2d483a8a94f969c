"""Exact price statistics, computed from counts per distinct price rather than raw purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_multiply, when

from tillstream.analytics.sales import CATEGORY, PRODUCT
from tillstream.functions import money
from tillstream.operators.lookup import Lookup
from tillstream.operators.running import with_running_totals
from tillstream.scratch import checkpoint


def category_quantiles(
    purchases: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute each category's minimum, maximum and nearest-rank quantiles of finite prices."""
    price = col("price")
    counts = purchases.where(money.is_finite(price)).groupBy(CATEGORY, price).count()
    cumulative_counts = with_running_totals(
        counts, [CATEGORY], [price], {"reached": col("count")}
    )
    quantiles = (
        F.min(when(col("reached") * 100 >= col("reached_overall") * q, price)).alias(
            f"p{q}"
        )
        for q in percentiles
    )
    return cumulative_counts.groupBy(CATEGORY).agg(
        F.sum("count").alias("prices"),
        F.min(price).alias("min_price"),
        *quantiles,
        F.max(price).alias("max_price"),
    )


def find_outliers(
    purchases: DataFrame, mad_threshold: int = 10, min_samples: int = 5
) -> DataFrame:
    """Find purchases over ``mad_threshold`` median absolute deviations from their product's median.

    Each product's distinct prices are ranked in chunks, so their cardinality is not limited.
    """
    with_cents = purchases.withColumn("cents", money.cents(col("price")))
    abs_deviation = F.abs(col("cents") - col("median"))
    valid_purchases = with_cents.where(
        col(PRODUCT).isNotNull() & (F.abs("price") < money.PRICE_UPPER_BOUND)
    )
    counts = checkpoint(valid_purchases.groupBy(PRODUCT, "cents").count())
    medians = _lower_medians(counts, col("cents"), "median")
    medians = Lookup(medians.where(col("prices") >= min_samples).drop("prices"))
    median_deviations = _lower_medians(
        medians.join(counts, [PRODUCT]), abs_deviation, "spread"
    )
    return (
        Lookup(medians.join(median_deviations, [PRODUCT], skewed=False))
        .join(
            with_cents,
            [PRODUCT],
            where=abs_deviation > try_multiply("spread", lit(mad_threshold)),
        )
        .select(
            PRODUCT,
            "price",
            "purchase_date",
            "ip_address",
            money.cents_to_double(col("median")).alias("median_price"),
            money.cents_to_double(col("spread")).alias("median_deviation"),
        )
    )


def _lower_medians(counts: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Return each product's count-weighted lower median of ``value`` and number of ``prices``."""
    cumulative_counts = with_running_totals(
        counts.select(PRODUCT, value.alias(output_col), "count"),
        [PRODUCT],
        [col(output_col)],
        {"reached": col("count")},
    )
    upper_half = cumulative_counts.where(col("reached") * 2 >= col("reached_overall"))
    return upper_half.groupBy(PRODUCT).agg(
        F.min(output_col).alias(output_col), F.max("reached_overall").alias("prices")
    )
