"""Purchase reports by source network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillstream.analytics.geolocation import aggregate_with_index
from tillstream.analytics.sales import CATEGORY, amount_spent, aggregate_totals
from tillstream.functions import ipv4, money
from tillstream.operators.address_index import (
    NO_ADDRESS,
    AddressIndex,
    explode_blocks,
    build_nesting_index,
    with_address,
)
from tillstream.operators.address_ranges import (
    BLOCK_COLUMNS,
    canonical_network,
    parse_valid_blocks,
)
from tillstream.operators.ranking import top_k
from tillstream.scratch import checkpoint

_FLAGS = {"proxy": "is_anonymous_proxy", "satellite": "is_satellite_provider"}
_COARSE_PREFIX = 16


def block_spending(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct buyers and spending over each distinct valid block's hosts."""
    blocks = parse_valid_blocks(networks).select(*BLOCK_COLUMNS).distinct()
    address_totals = aggregate_totals(with_address(purchases), "ip_value")
    block_totals = (
        explode_blocks(build_nesting_index(blocks).attach(address_totals, skewed=False))
        .groupBy(*BLOCK_COLUMNS)
        .agg(
            F.sum("purchases").alias("purchases"),
            F.count("*").alias("addresses"),
            F.sum("cents").alias("cents"),
        )
    )
    joined = blocks.join(block_totals, list(BLOCK_COLUMNS), "left").fillna(
        0, ["purchases", "addresses"]
    )
    return joined.select(canonical_network(), "purchases", "addresses", amount_spent())


def build_flag_index(networks: DataFrame) -> AddressIndex:
    """Build an index counting the ``proxy`` and ``satellite`` blocks that contain each address."""
    is_set = {flag: col(column) == 1 for flag, column in _FLAGS.items()}
    flagged = parse_valid_blocks(networks.where(is_set["proxy"] | is_set["satellite"]))
    blocks = flagged.groupBy(*BLOCK_COLUMNS).agg(
        *(count_if(is_set[flag]).alias(flag) for flag in _FLAGS)
    )
    return AddressIndex(blocks, summed=list(_FLAGS))


def flagged_spending(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Aggregate purchases and spending by category, with proxy and satellite subtotals."""
    count, cents = col("purchases"), col("cents")
    measures = [
        F.sum(count).alias("purchases"),
        money.cents_to_double(F.sum(cents)).alias("total_spending"),
    ]
    for flag in _FLAGS:
        is_flagged = col(flag) > 0
        measures.append(
            F.sum(when(is_flagged, count).otherwise(0)).alias(f"{flag}_purchases")
        )
        measures.append(
            money.cents_to_double(F.sum(when(is_flagged, cents))).alias(
                f"{flag}_spending"
            )
        )
    flag_totals = aggregate_with_index(
        purchases, build_flag_index(networks), *_FLAGS, by=[CATEGORY]
    )
    return flag_totals.groupBy(CATEGORY).agg(*measures)


def top_unmatched_subnets(
    purchases: DataFrame, networks: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top /24 subnets by count of purchases from addresses that no block covers."""
    index = build_nesting_index(parse_valid_blocks(networks), with_ends=True)
    address, prefix = col("ip_value"), lit(24)
    subnets = (
        aggregate_with_index(purchases, index, "ip_value", "prefix_bits")
        .where(col("prefix_bits").isNull() & (address != NO_ADDRESS))
        .groupBy(ipv4.first_address(address, prefix).alias("start"))
        .agg(F.sum("purchases").alias("purchases"), F.count("*").alias("addresses"))
    )
    return top_k(subnets, "purchases", "start", limit).select(
        ipv4.format_cidr(col("start"), prefix).alias("subnet"), "purchases", "addresses"
    )


def find_heavy_hitters(purchases: DataFrame, one_in: int = 200) -> DataFrame:
    """Find hierarchical heavy hitters: blocks of any size with at least 1/``one_in`` of purchases.

    A block's ``own_purchases`` excludes purchases in its reported descendants. Only blocks whose
    full count meets the threshold are candidates, and each prefix length has at most ``one_in``.
    The first pass counts by /16, and the second counts individual addresses only within /16s that
    meet the threshold, so the shuffle size does not grow with the number of buyers.
    """
    address = col("ip_value")
    addresses = with_address(purchases).select(
        address, ipv4.first_address(address, lit(_COARSE_PREFIX)).alias("coarse")
    )
    coarse_counts = checkpoint(addresses.groupBy("coarse").count()).where(
        col("coarse") >= 0
    )
    meets_threshold = (
        col("count") * one_in >= coarse_counts.select(F.sum("count")).scalar()
    )
    address_counts = (
        addresses.join(
            broadcast(coarse_counts.where(meets_threshold)), "coarse", "semi"
        )
        .groupBy(address)
        .count()
    )

    def explode_prefixes(
        counts: DataFrame, min_prefix: int, max_prefix: int
    ) -> DataFrame:
        prefixes = explode(sequence(lit(min_prefix), lit(max_prefix)))
        return counts.toDF("ip_value", "count").withColumn("prefix", prefixes)

    candidates = (
        explode_prefixes(coarse_counts, 0, _COARSE_PREFIX)
        .union(explode_prefixes(address_counts, _COARSE_PREFIX + 1, ipv4.ADDRESS_BITS))
        .groupBy(
            "prefix", ipv4.first_address(address, col("prefix")).alias("block_start")
        )
        .agg(F.sum("count").alias("count"))
        .where(meets_threshold)
        .withColumn("own", col("count"))
        .select(struct("prefix", "block_start", "count", "own").alias("block"))
    )
    sorted_candidates = candidates.agg(
        sort_array(collect_list("block"), asc=False).alias("blocks"),
        F.max("block.count").alias("everything"),
    )
    heavy_hitters = _discount_nested(col("blocks"), col("everything"), one_in)
    return sorted_candidates.select(inline(heavy_hitters)).select(
        canonical_network(),
        col("own").alias("own_purchases"),
        col("count").alias("purchases"),
    )


def _discount_nested(sorted_blocks: Column, total_count: Column, one_in: int) -> Column:
    """Select blocks that still meet the threshold after subtracting their selected descendants.

    ``sorted_blocks`` must be ordered by descending prefix length.
    """

    def append_if_heavy_hitter(acc: Column, block: Column) -> Column:
        descendants = F.filter(
            acc,
            lambda other: ipv4.first_address(other.block_start, block.prefix)
            == block.block_start,
        )
        discounted_count = aggregate(
            descendants, block["count"], lambda remaining, other: remaining - other.own
        )
        with_block = array_append(acc, block.withField("own", discounted_count))
        return when(discounted_count * one_in >= total_count, with_block).otherwise(acc)

    return aggregate(
        sorted_blocks, F.slice(sorted_blocks, 1, 0), append_if_heavy_hitter
    )
