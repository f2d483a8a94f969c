"""Market basket analysis. A *basket* is the set of products one IP address buys on one day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    to_date,
    unix_date,
)

from tillstream.analytics.sales import PRODUCT
from tillstream.analytics.trends import filter_dated_purchases
from tillstream.functions import ipv4
from tillstream.operators.address_index import NO_ADDRESS, with_address
from tillstream.operators.components import connected_components
from tillstream.operators.cooccurrence import frequent_pairs
from tillstream.operators.lookup import Lookup
from tillstream.scratch import checkpoint


def find_frequent_pairs(
    purchases: DataFrame, min_baskets: int = 3, one_in: int = 10_000
) -> DataFrame:
    """Return the product pairs that meet the minimum support.

    A pair must occur in at least ``min_baskets`` baskets and ``1 / one_in`` of all baskets.
    ``baskets`` counts the baskets with both products, ``in_a`` and ``in_b`` count the baskets with
    each product, and ``all_baskets`` is the total.

    Purchases are scanned once to get the distinct products per basket. Products below the support
    threshold cannot be in a frequent pair, so they are pruned before pairs are generated.
    """
    valid_purchases = with_address(
        filter_dated_purchases(purchases.where(col(PRODUCT) != ""))
    )
    epoch_day = unix_date(to_date("purchase_date")).cast("bigint")
    basket_id = (epoch_day * ipv4.ADDRESS_COUNT + col("ip_value")).alias("set")
    basket_items = checkpoint(
        valid_purchases.where(col("ip_value") != NO_ADDRESS)
        .select(basket_id, PRODUCT)
        .distinct()
    )
    total_baskets = basket_items.select("set").distinct().count()
    min_support = max(min_baskets, -(-total_baskets // one_in))

    frequent_products = (
        basket_items.groupBy(PRODUCT).count().where(col("count") >= min_support)
    )
    product_lookup = Lookup(
        frequent_products.withColumn("item", monotonically_increasing_id())
    )
    pairs = frequent_pairs(
        product_lookup.join(basket_items, [PRODUCT]).select("set", "item"), min_support
    )
    for side in ("item", "partner"):
        product = struct(PRODUCT, "count").alias(f"{side}_product")
        pairs = product_lookup.select(col("item").alias(side), product).join(
            pairs, [side]
        )
    product_a, product_b = (
        func("item_product", "partner_product") for func in (least, greatest)
    )
    return pairs.select(
        product_a[PRODUCT].alias("product_a"),
        product_b[PRODUCT].alias("product_b"),
        col("shared").alias("baskets"),
        product_a["count"].alias("in_a"),
        product_b["count"].alias("in_b"),
        lit(total_baskets).cast("bigint").alias("all_baskets"),
    )


def compute_pair_lift(purchases: DataFrame) -> DataFrame:
    """Return frequent pairs with their ``lift``, the ratio of observed to chance co-occurrence."""
    numerator = col("baskets").cast("double") * col("all_baskets")
    lift = numerator / (col("in_a").cast("double") * col("in_b"))
    return find_frequent_pairs(purchases).select(
        "product_a", "product_b", "baskets", lift.alias("lift")
    )


def find_affinity_groups(purchases: DataFrame, one_in: int = 20) -> DataFrame:
    """Group products into connected components.

    The edges are the frequent pairs with a Jaccard similarity of at least ``1 / one_in``.
    """
    union_size = col("in_a") + col("in_b") - col("baskets")
    edges = find_frequent_pairs(purchases).where(col("baskets") * one_in >= union_size)
    components = connected_components(edges.select("product_a", "product_b"))
    component_sizes = components.groupBy("component").agg(
        count("*").alias("group_size")
    )
    return components.join(component_sizes, "component").select(
        col("node").alias(PRODUCT), col("component").alias("group_name"), "group_size"
    )
