"""Segment addresses by their category distributions using k-means.

Distributions and centroids are sparse tables keyed by category, so any number of categories works.
Random initialisation favours outliers (one-time buyers of rare categories) and wastes clusters on
them. Centroids are instead initialised at the most frequent categories, with one for all the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    lit,
    struct,
    when,
)

from tillstream.analytics.buyers import ADDRESS
from tillstream.models import behaviour
from tillstream.operators.lookup import Lookup
from tillstream.operators.ranking import top_k
from tillstream.scratch import checkpoint

# Shares are summed as integer multiples of this unit, so results do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-30


def segment_addresses(
    purchases: DataFrame,
    num_segments: int = 8,
    max_iterations: int = 20,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return each valid address with its count of categorised ``purchases`` and zero-based ``segment``.

    Training stops when an iteration reduces the mean squared distance by ``tolerance`` or less.
    """
    distributions = checkpoint(
        behaviour.compute_facet_distributions(purchases, "categories").drop("facet")
    )
    category_counts = distributions.groupBy("value").agg(F.sum("count").alias("uses"))
    top_categories = top_k(category_counts, "uses", "value", num_segments - 1).collect()
    centroids = purchases.sparkSession.createDataFrame(
        [(segment, row.value, 2 / 3) for segment, row in enumerate(top_categories)],
        "segment INT, value STRING, weight DOUBLE",
    )

    cost = float("inf")
    for _ in range(max_iterations):
        assignments = checkpoint(
            _assign_nearest_centroid(distributions, Lookup(centroids), num_segments)
        )
        previous_cost = cost
        cost = (assignments.agg(avg("distance")).first()[0] or 0) * _FIXED_POINT_UNIT
        if previous_cost - cost <= tolerance:
            break
        centroids = _compute_centroids(distributions, assignments)
    return assignments.drop("distance")


def _assign_nearest_centroid(
    distributions: DataFrame, centroids: Lookup, num_segments: int
) -> DataFrame:
    """Assign each address to its nearest centroid. ``distance`` omits the address's own squared norm."""
    segment = col("segment")
    weight = col("weight")
    sum_squares = centroids.rows.groupBy(segment).agg(
        F.sum((weight * weight / _FIXED_POINT_UNIT).cast("bigint"))
    )
    squared_norms = dict(sum_squares.collect())
    cross_term = (2 * col("share") * weight / _FIXED_POINT_UNIT).cast("bigint")

    def build_candidate(segment_id: int) -> Column:
        distance = squared_norms.get(segment_id, 0) - F.sum(
            when(segment == segment_id, cross_term).otherwise(0)
        )
        return struct(distance.alias("distance"), lit(segment_id).alias("segment"))

    return (
        centroids.join(distributions, ["value"], "left")
        .groupBy(ADDRESS, col("total").alias("purchases"))
        .agg(array_min(array(*map(build_candidate, range(num_segments)))).alias("best"))
        .select(ADDRESS, "purchases", "best.*")
    )


def _compute_centroids(distributions: DataFrame, assignments: DataFrame) -> DataFrame:
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("members"))
    share_sum = (
        F.sum((col("share") / _FIXED_POINT_UNIT).cast("bigint")) * _FIXED_POINT_UNIT
    )
    sums = (
        distributions.join(assignments, ADDRESS)
        .groupBy("segment", "value")
        .agg(share_sum.alias("shares"))
    )
    weight = (col("shares") / col("members")).alias("weight")
    return sums.join(broadcast(segment_sizes), "segment").select(
        "segment", "value", weight
    )
