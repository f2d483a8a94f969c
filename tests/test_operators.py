import random
import tracemalloc
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    desc_nulls_last,
    floor,
    lit,
    nullif,
    rank,
    size,
    struct,
    when,
)

from tests.support import assert_same_rows, max_partition_fraction, get_physical_plan
from tillstream.operators import cooccurrence
from tillstream.operators.components import connected_components
from tillstream.operators.lookup import BROADCAST_BYTES, Lookup
from tillstream.operators.ranking import filter_by_rank
from tillstream.operators.running import with_running_totals

ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 11 != 0, row_id % 300)
    return spark.range(0, 4000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def unmerged_partitions(setting):
    setting("spark.sql.shuffle.partitions", 16)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


def labels(spark):
    return spark.range(400).select(
        (col("id") % 200).alias("key"), F.hex("id").alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_lookup_matches_plain_join(spark, setting, skewed, how, limit):
    setting(BROADCAST_BYTES, limit)
    expected_df = skewed.join(labels(spark), "key", how)
    joined_df = Lookup(labels(spark)).join(skewed, ["key"], how)
    assert sorted(joined_df.columns) == sorted(expected_df.columns)
    assert_same_rows(joined_df.select(expected_df.columns), expected_df)


def test_lookup_counts_string_length_toward_broadcast_threshold(spark, setting):
    setting(BROADCAST_BYTES, 10_000)
    short_text_df, long_text_df = (
        spark.range(10).withColumn("text", lit("x" * n)) for n in (10, 2000)
    )
    assert Lookup(short_text_df).fits_broadcast
    assert not Lookup(long_text_df).fits_broadcast
    assert not Lookup(long_text_df.select(struct("*").alias("nested"))).fits_broadcast


def test_large_lookup_spreads_hot_key_across_partitions(
    spark, setting, skewed, unmerged_partitions
):
    setting(BROADCAST_BYTES, 0)
    joined_df = Lookup(labels(spark)).join(skewed, ["key"], "left")
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert max_partition_fraction(skewed.join(labels(spark), "key", "left")) > 0.5
    assert max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("group", [[], ["key"]])
@pytest.mark.parametrize("own_slices", [False, True])
def test_running_totals_match_window_sums(skewed, group, own_slices):
    sum_exprs = {"place": lit(1), "reached": col("id") % 7}
    slice_expr = -floor(col("id") / 500) if own_slices else None
    group_window = Window.partitionBy(*group)
    expected_df = skewed.select(
        "*",
        *(
            F.sum(expr).over(group_window.orderBy(desc("id")))
            for expr in sum_exprs.values()
        ),
        *(F.sum(expr).over(group_window) for expr in sum_exprs.values()),
    )
    assert_same_rows(
        with_running_totals(skewed, group, [desc("id")], sum_exprs, slice_expr),
        expected_df,
    )


def test_running_totals_spread_hot_key_across_partitions(skewed, unmerged_partitions):
    numbered_df = with_running_totals(skewed, ["key"], [col("id")], {"place": lit(1)})
    assert max_partition_fraction(numbered_df) < 0.3


@pytest.mark.parametrize("dense", [False, True])
def test_filter_by_rank_matches_window_rank(skewed, dense):
    scored_df = skewed.withColumn("score", nullif(col("id") % 7, lit(6)))
    rank_window = Window.partitionBy("key").orderBy(desc_nulls_last("score"))
    ranked_df = scored_df.withColumn(
        "rank", (dense_rank() if dense else rank()).over(rank_window)
    )
    filtered_df = filter_by_rank(
        scored_df, ["key"], "score", last=7, first=3, dense=dense
    )
    assert_same_rows(filtered_df, ranked_df.where("rank BETWEEN 3 AND 7"))


def test_large_rank_tie_does_not_skew_partitions(skewed):
    assert (
        max_partition_fraction(filter_by_rank(skewed, [], "key", last=300, dense=True))
        < 0.1
    )


def test_frequent_pairs_match_brute_force_counts(spark, setting, monkeypatch):
    setting(ARROW_BATCH_ROWS, 7)
    monkeypatch.setattr(cooccurrence, "_ITEMS_PER_PIECE", 200)
    monkeypatch.setattr(cooccurrence, "_ITEMS_PER_BLOCK", 40)
    monkeypatch.setattr(cooccurrence, "_TASKS_PER_MERGE", 3)
    rng = random.Random(3)
    items = [n * 2**33 - 5 for n in range(300)]
    itemsets = [sorted(rng.sample(items[:20], rng.randint(0, 6))) for _ in range(400)]
    itemsets += [items, items[::2], items[::3], items[-1:]]
    pair_counts = Counter(
        pair for itemset in itemsets for pair in combinations(itemset, 2)
    )
    members_df = spark.createDataFrame(
        [(set_id, item) for set_id, itemset in enumerate(itemsets) for item in itemset]
    )
    pairs_df = cooccurrence.frequent_pairs(members_df.toDF("set", "item"), at_least=3)
    assert_same_rows(
        pairs_df, [(*pair, n) for pair, n in pair_counts.items() if n >= 3]
    )


def test_large_itemset_is_counted_exactly_without_skew(spark):
    members_df = spark.range(10_000).selectExpr("0L AS set", "id AS item")
    blocks_df = cooccurrence.build_pair_blocks(members_df)
    assert max_partition_fraction(blocks_df) < 0.2
    assert (
        blocks_df.agg(F.sum(size("items") * size("partners"))).first()[0] == 10_000**2
    )
    subset_df = members_df.where("item % 1000 = 0").withColumn("set", lit(1))
    pairs_df = cooccurrence.frequent_pairs(members_df.union(subset_df), at_least=2)
    assert_same_rows(
        pairs_df, [(*pair, 2) for pair in combinations(range(0, 10_000, 1000), 2)]
    )


@pytest.mark.parametrize("items_per_row", [1, 20])
def test_cooccurrence_counting_uses_bounded_memory(items_per_row):
    def measure_peak_bytes(num_rows):
        items = np.arange(items_per_row)
        partners = np.arange(100, 200)
        batch = pa.record_batch(
            {"items": [items] * num_rows, "partners": [partners] * num_rows}
        )
        tracemalloc.start()
        try:
            count_batches = cooccurrence._count_cooccurrences(iter([batch]))
            num_pairs = sum(
                counts["shared"].flatten().to_numpy().sum() for counts in count_batches
            )
            assert num_pairs == num_rows * len(items) * len(partners)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.5 * measure_peak_bytes(6_000) > measure_peak_bytes(30_000)


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_connected_components_handle_long_chains(spark, setting, batch_rows):
    setting(ARROW_BATCH_ROWS, batch_rows)
    nodes = random.Random(5).sample([f"n{n}" for n in range(100)], 100)
    chain = nodes[:60]
    ring = nodes[60:70]
    star = nodes[70:]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((star[0], leaf) for leaf in star),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges + edges[:5] + [("alone", "alone")])
    )
    assert_same_rows(
        components_df,
        [
            (node, min(component))
            for component in (chain, ring, star)
            for node in component
        ],
    )
