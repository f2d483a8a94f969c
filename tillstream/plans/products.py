"""Sales queries by category and product."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import baskets, packing, sales, trends
from tillstream.analytics.sales import CATEGORY, PRODUCT
from tillstream.plans import terms
from tillstream.session import get_shuffle_partitions
from tillstream.sources.archive import read_table


def _compute_category_totals(spark: SparkSession, archive: str) -> DataFrame:
    return sales.aggregate_totals(read_table(spark, archive, "purchases"), CATEGORY)


def _compute_product_totals(spark: SparkSession, archive: str) -> DataFrame:
    return sales.aggregate_totals(
        read_table(spark, archive, "purchases"), CATEGORY, PRODUCT
    )


def top_categories(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten categories by purchase count."""
    return sales.top_categories(_compute_category_totals(spark, archive))


TOP_CATEGORIES_SQL = f"FROM {terms.top_categories()}"


def top_categories_named(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten categories, counting only purchases with a product name."""
    purchases = read_table(spark, archive, "purchases")
    return sales.top_categories(sales.named_category_counts(purchases))


TOP_CATEGORIES_NAMED_SQL = f"FROM {terms.top_categories(counted='product_name')}"


def top_categories_spending(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten categories by total spending."""
    return sales.top_categories_by_spending(_compute_category_totals(spark, archive))


TOP_CATEGORIES_SPENDING_SQL = f"FROM {terms.top_categories_by_spending()}"


def top_products(spark: SparkSession, archive: str) -> DataFrame:
    """Return each category's top three products by purchase count, including ties."""
    return sales.products_by_count(_compute_product_totals(spark, archive))


TOP_PRODUCTS_SQL = f"FROM {terms.rank_products_by_count()} WHERE rank <= 3"


def third_product_count(spark: SparkSession, archive: str) -> DataFrame:
    """Return the products ranked exactly third in their category by purchase count."""
    return sales.products_by_count(_compute_product_totals(spark, archive), first=3)


THIRD_PRODUCT_COUNT_SQL = f"FROM {terms.rank_products_by_count()} WHERE rank = 3"


def third_product_spending(spark: SparkSession, archive: str) -> DataFrame:
    """Return the products ranked exactly third in their category by total spending."""
    return sales.products_by_spending(_compute_product_totals(spark, archive), first=3)


THIRD_PRODUCT_SPENDING_SQL = f"FROM {terms.third_ranked_products_by_spending()}"


def third_product_dense(spark: SparkSession, archive: str) -> DataFrame:
    """Build the warehouse product report: dense rank three, with counts sorted as strings."""
    return sales.products_at_dense_rank(_compute_product_totals(spark, archive))


THIRD_PRODUCT_DENSE_SQL = """
SELECT product_category, product_name AS product, count(*)::VARCHAR AS purchases_count,
       (dense_rank() OVER by_text)::INT AS rank
FROM purchases WHERE product_name IS NOT NULL GROUP BY product_category, product_name
WINDOW by_text AS (PARTITION BY product_category ORDER BY purchases_count DESC) QUALIFY rank = 3"""


def product_rank_table(spark: SparkSession, archive: str) -> DataFrame:
    """Rank every product with each report's ranking method to show where the reports differ."""
    return sales.product_ranks(_compute_product_totals(spark, archive))


PRODUCT_RANK_TABLE_SQL = f"""
SELECT product_category, product_name, n AS purchases_count,
       spent{terms.AS_DOUBLE} AS total_spending,
       (rank() OVER (category ORDER BY n DESC))::INT AS count_rank,
       (dense_rank() OVER (category ORDER BY n DESC))::INT AS distinct_rank,
       (dense_rank() OVER (category ORDER BY n::VARCHAR DESC))::INT AS text_rank,
       (rank() OVER (category ORDER BY spent DESC NULLS LAST))::INT AS spending_rank,
       (row_number() OVER (category ORDER BY n DESC, product_name))::INT AS row_num
FROM (SELECT product_category, product_name, count(*) AS n, {terms.EXACT_SPENDING} AS spent
      FROM purchases WHERE product_name IS NOT NULL GROUP BY ALL)
WINDOW category AS (PARTITION BY product_category)"""


def product_spending_concentration(spark: SparkSession, archive: str) -> DataFrame:
    """Rank products by spending with their cumulative share of the total, for Pareto analysis."""
    return sales.cumulative_spending_share(read_table(spark, archive, "purchases"))


PRODUCT_SPENDING_CONCENTRATION_SQL = f"""
SELECT product_name, spent{terms.AS_DOUBLE} AS total_spending, row_number() OVER best AS place,
       (100 * sum(spent) OVER best)::DOUBLE / (100 * sum(spent) OVER ())::DOUBLE AS cumulative_share
FROM (SELECT product_name, {terms.EXACT_SPENDING} AS spent FROM purchases GROUP BY ALL)
WHERE product_name IS NOT NULL AND spent > 0
WINDOW best AS (ORDER BY spent DESC, product_name)"""


def rolling_week_top_categories(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top categories per trailing seven-day window, with their ranks a week earlier."""
    return trends.rolling_top_categories(read_table(spark, archive, "purchases"))


ROLLING_WEEK_TOP_CATEGORIES_SQL = """
WITH daily AS (
    SELECT purchase_date::DATE AS d, product_category, count(*) AS n
    FROM purchases WHERE purchase_date IS NOT NULL GROUP BY ALL),
placed AS (
    SELECT window_end, back, product_category, sum(n)::BIGINT AS purchases,
           (row_number() OVER (PARTITION BY window_end, back
                               ORDER BY sum(n) DESC, product_category NULLS FIRST))::INT AS place
    FROM (SELECT DISTINCT d AS window_end, unnest([0, 7]) AS back FROM daily)
    JOIN daily ON d BETWEEN window_end - back - 6 AND window_end - back
    GROUP BY window_end, back, product_category)
SELECT a.window_end, a.product_category, a.purchases, a.place, b.place AS place_week_before
FROM placed a LEFT JOIN placed b ON b.back = 7 AND a.window_end = b.window_end
    AND a.product_category IS NOT DISTINCT FROM b.product_category
WHERE a.back = 0 AND a.place <= 10"""


def pack_product_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Serialize each category's products and purchase counts into one delimited string."""
    return packing.pack(_compute_product_totals(spark, archive)).drop("page")


PACK_PRODUCT_COUNTS_SQL = """
SELECT product_category, count(entry) AS products,
       coalesce(string_agg(entry, ',' ORDER BY entry), '') AS packed
FROM (SELECT product_category, product_name || ':' || count(*) AS entry
      FROM purchases GROUP BY product_category, product_name)
GROUP BY product_category"""


def unpack_product_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Round-trip product counts through the packed format and return one row per entry."""
    counts = _compute_product_totals(spark, archive).where(packing.is_packable())
    return packing.unpack(packing.pack(counts, pages=get_shuffle_partitions(spark)))


UNPACK_PRODUCT_COUNTS_SQL = """
SELECT product_category, product_name AS product, count(*)::VARCHAR AS purchases_count
FROM purchases WHERE NOT regexp_matches(product_name, '[,:]') GROUP BY ALL"""


def products_bought_together(spark: SparkSession, archive: str) -> DataFrame:
    """Find product pairs often bought by the same IP address on the same day, with their lift."""
    return baskets.compute_pair_lift(read_table(spark, archive, "purchases"))


_PAIRS = f"""
items AS MATERIALIZED (
    SELECT DISTINCT ip_address, purchase_date::DATE AS d, product_name
    FROM {terms.DATED_PURCHASES_WITH_VALID_IP} WHERE product_name <> ''),
counted AS (SELECT product_name, count(*) AS n FROM items GROUP BY ALL),
pairs AS MATERIALIZED (
    SELECT product_a, product_b, baskets, a.n AS in_a, b.n AS in_b,
           (SELECT count(DISTINCT (ip_address, d)) FROM items) AS total
    FROM (SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS baskets
          FROM items a JOIN items b USING (ip_address, d)
          WHERE a.product_name < b.product_name GROUP BY ALL)
    JOIN counted a ON a.product_name = product_a JOIN counted b ON b.product_name = product_b),
frequent AS (FROM pairs WHERE baskets >= 3 AND baskets * 10000 >= total)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_PAIRS}
SELECT product_a, product_b, baskets, baskets::DOUBLE * total / (in_a::DOUBLE * in_b) AS lift
FROM frequent"""


def product_affinity_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Group products into the connected components of the co-purchase graph."""
    return baskets.find_affinity_groups(read_table(spark, archive, "purchases"))


PRODUCT_AFFINITY_GROUPS_SQL = f"""
WITH RECURSIVE {_PAIRS},
links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM frequent WHERE baskets * 20 >= in_a + in_b - baskets),
reach(product_name, other) AS (
    SELECT here, here FROM links
    UNION SELECT product_name, there FROM reach JOIN links ON other = here)
SELECT product_name, min(other) AS group_name, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reach GROUP BY product_name"""
