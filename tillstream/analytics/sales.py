"""Category and product reports.

Purchases are first aggregated into *totals*, which each report then ranks. This lets several
reports share one scan, and lets a stream keep the totals as state and reuse the same rankings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    struct,
    when,
)

from tillstream.functions import money
from tillstream.operators.lookup import Lookup
from tillstream.operators.ranking import filter_by_rank, top_k
from tillstream.operators.running import with_running_totals
from tillstream.scratch import checkpoint

CATEGORY = "product_category"
PRODUCT = "product_name"


def aggregate_totals(purchases: DataFrame, *keys: str | Column) -> DataFrame:
    """Count ``purchases`` and sum their prices exactly in ``cents``, grouped by ``keys``."""
    return purchases.groupBy(*keys).agg(
        count("*").alias("purchases"), money.total_cents(col("price")).alias("cents")
    )


def roll_up(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Re-aggregate totals by coarser keys, summing ``purchases`` and ``cents`` where present."""
    measures = (name for name in ("purchases", "cents") if name in totals.columns)
    return totals.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def amount_spent(name: str = "total_spending") -> Column:
    """Convert the ``cents`` column of a totals row to a currency amount."""
    return money.cents_to_double(col("cents")).alias(name)


def zero_unnamed_totals(product_totals: DataFrame) -> DataFrame:
    """Set the purchase count to zero where the product name is null."""
    purchase_count = when(col(PRODUCT).isNotNull(), col("purchases")).otherwise(0)
    return product_totals.withColumn("purchases", purchase_count)


def named_category_counts(purchases: DataFrame) -> DataFrame:
    """Count ``purchases`` with a non-null product name per category."""
    return purchases.groupBy(CATEGORY).agg(count(PRODUCT).alias("purchases"))


def top_categories(category_totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top categories by purchase count."""
    ranked = top_k(category_totals, "purchases", CATEGORY, limit)
    return ranked.select(CATEGORY, col("purchases").alias("purchases_by_category"))


def top_categories_by_spending(
    category_totals: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top categories by spending."""
    return top_k(category_totals, "cents", CATEGORY, limit).select(
        CATEGORY, amount_spent()
    )


def products_by_count(
    product_totals: DataFrame, first: int = 1, last: int = 3
) -> DataFrame:
    """Return each category's products ranked ``first`` to ``last`` by count. Ties share a rank."""
    counts = zero_unnamed_totals(product_totals).select(
        CATEGORY, PRODUCT, col("purchases").alias("purchases_count")
    )
    return filter_by_rank(counts, [CATEGORY], "purchases_count", last, first)


def products_by_spending(
    product_totals: DataFrame, first: int = 1, last: int = 3
) -> DataFrame:
    """Like ``products_by_count``, but rank by spending."""
    ranked = filter_by_rank(product_totals, [CATEGORY], "cents", last, first)
    return ranked.select(CATEGORY, PRODUCT, amount_spent())


def products_at_dense_rank(
    product_totals: DataFrame, rank: int = 3, counts_as_text: bool = True
) -> DataFrame:
    """Build the warehouse report of each category's named products at dense ``rank`` by count.

    The warehouse tables store the count as a string and sort it lexicographically, so "9" ranks
    above "12". Set ``counts_as_text=False`` for numeric ordering.
    """
    counts = product_totals.where(col(PRODUCT).isNotNull()).select(
        CATEGORY,
        col(PRODUCT).alias("product"),
        col("purchases").cast("string").alias("purchases_count"),
        "purchases",
    )
    measure = "purchases_count" if counts_as_text else "purchases"
    return filter_by_rank(counts, [CATEGORY], measure, rank, rank, dense=True).drop(
        "purchases"
    )


def product_ranks(product_totals: DataFrame) -> DataFrame:
    """Rank every named product within its category using each of the reports' ranking methods.

    Ranks that allow ties are computed on a category's distinct values and joined back, since the
    long tail of products is heavily tied. N purchases have at most sqrt(2N) distinct counts.
    """
    products = checkpoint(product_totals.where(col(PRODUCT).isNotNull()))
    count_key = struct(CATEGORY, "purchases").alias("count_key")
    spending_key = struct(CATEGORY, "cents").alias("spending_key")
    tie_count = col("count")

    category_window = Window.partitionBy(CATEGORY)
    numeric_window = category_window.orderBy(desc("purchases"))
    lexicographic_window = category_window.orderBy(
        col("purchases").cast("string").desc()
    )
    count_ranks = (
        products.groupBy(CATEGORY, "purchases")
        .count()
        .select(
            count_key,
            (F.sum(tie_count).over(numeric_window) - tie_count + 1)
            .cast("int")
            .alias("count_rank"),
            row_number().over(numeric_window).alias("distinct_rank"),
            row_number().over(lexicographic_window).alias("text_rank"),
        )
    )
    spending_ranks = with_running_totals(
        products.groupBy(CATEGORY, "cents").count(),
        [CATEGORY],
        [desc_nulls_last("cents")],
        {"reached": tie_count},
    ).select(
        spending_key,
        (col("reached") - tie_count + 1).cast("int").alias("spending_rank"),
    )

    ranked = with_running_totals(
        products, [CATEGORY], [desc("purchases"), asc(PRODUCT)], {"row_num": lit(1)}
    ).select("*", count_key, spending_key)
    ranked = Lookup(count_ranks).join(ranked, ["count_key"])
    ranked = Lookup(spending_ranks).join(ranked, ["spending_key"])
    return ranked.select(
        CATEGORY,
        PRODUCT,
        col("purchases").alias("purchases_count"),
        amount_spent(),
        "count_rank",
        "distinct_rank",
        "text_rank",
        "spending_rank",
        col("row_num").cast("int"),
    )


def cumulative_spending_share(purchases: DataFrame) -> DataFrame:
    """Rank products with positive spending, highest first, with their cumulative share of it."""
    product_totals = aggregate_totals(
        purchases.where(col(PRODUCT).isNotNull()), PRODUCT
    )
    ranked = with_running_totals(
        product_totals.where(col("cents") > 0).drop("purchases"),
        group=[],
        order=[desc("cents"), asc(PRODUCT)],
        terms={"place": lit(1), "reached": col("cents")},
    )
    share = col("reached").cast("double") / col("reached_overall").cast("double")
    return ranked.select(
        PRODUCT, amount_spent(), "place", share.alias("cumulative_share")
    )
