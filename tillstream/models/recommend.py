"""Recommend best-selling products from each address's preferred categories.

A product's score is the address's category affinity times the product's share of that category's
buyers. Affinity is the address's purchase count in the category plus a popularity-based prior.

To avoid a cross join with the catalogue, products are placed in popularity rankings (identified by
``shelf``), one per category and one global. If an address has bought n products in a ranking, its
top k unpurchased ones are among the first n + k. Products in categories it never bought from are
scored by popularity alone, so the global ranking covers those, and the result is the exact top k.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    explode,
    floor,
    getbit,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from tillstream.analytics.buyers import ADDRESS, filter_valid_addresses
from tillstream.analytics.quality import most_frequent_categories
from tillstream.analytics.sales import PRODUCT
from tillstream.functions.bits import power_of_two
from tillstream.operators.lookup import Lookup
from tillstream.operators.ranking import top_k_per_group
from tillstream.operators.running import with_running_totals
from tillstream.scratch import checkpoint
from tillstream.session import (
    SHUFFLE_PARTITIONS_KEY,
    overridden,
    get_shuffle_partitions,
)

AVERAGE_PURCHASES = 8

_CANDIDATES_PER_TASK = 1_250_000
_COMMON_SHELF = 0
_WORD_BITS = 64


def recommend_products(history: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` unpurchased products for each valid address, ranked by ``place``.

    Each purchase generates about ``k`` candidates, so the partition count scales with the size of
    the history to keep per-task memory bounded.
    """
    spark = history.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark),
        math.ceil(history.count() * k / _CANDIDATES_PER_TASK),
    )
    with overridden(spark, SHUFFLE_PARTITIONS_KEY, num_partitions):
        return checkpoint(_recommend_unpurchased_products(history, k, num_partitions))


def _recommend_unpurchased_products(
    history: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    history = filter_valid_addresses(history.where(col(PRODUCT) != ""))
    purchase_counts = checkpoint(history.groupBy(ADDRESS, PRODUCT).count())
    rankings = Lookup(
        _rank_by_popularity(purchase_counts, most_frequent_categories(history))
    )
    candidates = _find_unpurchased_positions(
        rankings.join(purchase_counts, [PRODUCT]), k, num_partitions
    )

    category_purchases = when(col("shelf") == _COMMON_SHELF, 0).otherwise(
        col("purchases")
    )
    score = category_purchases * col("share_of_shelf") + AVERAGE_PURCHASES * col(
        "share_of_all"
    )
    scored = (
        rankings.join(candidates, ["shelf", "position"])
        .groupBy(ADDRESS, PRODUCT)
        .agg(F.max(score).alias("score"))
    )
    top_products = top_k_per_group(scored, [ADDRESS], [desc("score"), asc(PRODUCT)], k)
    return top_products.select(ADDRESS, "place", PRODUCT)


def _rank_by_popularity(purchase_counts: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each product's zero-based ``position`` and buyer share, in its category and globally."""
    category_ranking_id = xxhash64("main_category").bitwiseOR(1)
    ranking_ids = explode(array(lit(_COMMON_SHELF), category_ranking_id))
    buyers = col("buyers")
    buyer_counts = (
        purchase_counts.groupBy(PRODUCT)
        .agg(count("*").alias("buyers"))
        .join(categories, PRODUCT)
        .select(PRODUCT, buyers, ranking_ids.alias("shelf"))
    )
    order = [buyers.desc(), asc(PRODUCT)]
    sum_exprs = {"number": lit(1), "reached": buyers}
    return with_running_totals(buyer_counts, ["shelf"], order, sum_exprs).select(
        PRODUCT,
        "shelf",
        (col("number") - 1).alias("position"),
        (buyers / col("reached_overall")).alias("share_of_shelf"),
        (buyers / purchase_counts.select(count("*")).scalar()).alias("share_of_all"),
    )


def _find_unpurchased_positions(
    purchased: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Return at least the first ``k`` unpurchased positions per address and ranking.

    Each row includes the address's purchase count in that ranking.

    Purchased positions are packed into bitmap words before repartitioning by address, which limits
    skew from a gateway that has bought most of the catalogue. Each word covers the positions from
    the end of the previous word to its own end, and the last word covers all remaining positions.
    """
    position, word = col("position"), col("word")
    word_index = floor(position / _WORD_BITS)
    bit_index = (position % _WORD_BITS).cast("int")
    # Words are small but explode into many candidates, so AQE must not coalesce partitions by size.
    bitmap_words = (
        purchased.withColumn("word", word_index)
        .repartition(num_partitions, ADDRESS, "shelf", word)
        .groupBy(ADDRESS, "shelf", word)
        .agg(
            bit_or(power_of_two(bit_index)).alias("bits"),
            F.sum("count").alias("purchases"),
        )
        .repartition(num_partitions, ADDRESS)
    )
    window = Window.partitionBy(ADDRESS, "shelf").orderBy(word)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_end = when(lead(word).over(window).isNotNull(), (word + 1) * _WORD_BITS)
    position_ranges = bitmap_words.withColumns(
        {
            "start": (lag(word, default=-1).over(window) + 1) * _WORD_BITS,
            "stop": least(word_end, F.sum(bit_count("bits")).over(window) + k),
            "purchases": F.sum("purchases").over(unbounded_window),
        }
    )
    return (
        position_ranges.where(col("start") < col("stop"))
        .withColumn("position", explode(sequence("start", col("stop") - 1)))
        .where((word_index != word) | (getbit("bits", bit_index) == 0))
        .select(ADDRESS, "shelf", position, "purchases")
    )
