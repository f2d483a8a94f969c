"""Per-address purchase features, stored as sparse rows with no category cutoff or price clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    floor,
    log1p,
    signum,
    to_date,
    when,
    zeroifnull,
)

from tillstream.analytics.buyers import ADDRESS, filter_valid_addresses
from tillstream.analytics.sales import CATEGORY
from tillstream.functions import money
from tillstream.scratch import checkpoint

FACETS = ("hours", "prices", "categories")

_HOURS_PER_BIN = 3
# Approximate price bin width near zero. Bins are log-scaled and unbounded in both directions.
_PRICE_STEP = 33
_BINS_PER_LOG_UNIT = 3


def is_held_out(key: Column) -> Column:
    """Return whether a key is in the deterministic 20% holdout set used for model evaluation."""
    return crc32(key.cast("binary")) % 5 == 0


def compute_facet_distributions(purchases: DataFrame, *facets: str) -> DataFrame:
    """Return the purchase ``count`` for each valid address, ``facet`` and ``value``.

    ``total`` is the address's purchase count across all values of the facet, and ``share`` is
    ``count / total``. Zero counts are omitted.
    """
    price, category = col("price"), col(CATEGORY)
    log_price = signum(price) * log1p(F.abs(price) / (_PRICE_STEP * _BINS_PER_LOG_UNIT))
    facet_exprs = {
        "hours": floor(F.hour("purchase_date") / _HOURS_PER_BIN),
        "prices": when(money.is_finite(price), floor(log_price * _BINS_PER_LOG_UNIT)),
        "categories": when(category != "", category),
    }
    counts = checkpoint(
        filter_valid_addresses(purchases)
        .select(
            ADDRESS,
            *(facet_exprs[facet].cast("string").alias(facet) for facet in facets)
        )
        .unpivot(ADDRESS, list(facets), "facet", "value")
        .where(col("value").isNotNull())
        .groupBy(ADDRESS, "facet", "value")
        .count()
    )
    totals = counts.groupBy(ADDRESS, "facet").agg(F.sum("count").alias("total"))
    with_totals = counts.join(totals, [ADDRESS, "facet"])
    return with_totals.withColumn("share", col("count") / col("total"))


def compute_activity(purchases: DataFrame) -> DataFrame:
    """Return the number of ``purchases`` and hourly activity metrics for each valid address.

    ``active_hours`` is the number of clock hours with a purchase, and ``busiest_hour`` is the
    maximum purchase count in any one of them.
    """
    day = to_date("purchase_date").alias("date")
    hour = F.hour("purchase_date")
    dated_count = when(col("date").isNotNull(), col("count"))
    hourly_counts = (
        filter_valid_addresses(purchases).groupBy(ADDRESS, day, hour).count()
    )
    return hourly_counts.groupBy(ADDRESS).agg(
        F.sum("count").alias("purchases"),
        count(dated_count).alias("active_hours"),
        zeroifnull(F.max(dated_count)).alias("busiest_hour"),
    )
