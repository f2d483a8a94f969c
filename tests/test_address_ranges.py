"""Test the IP range operators against brute-force results near CIDR block boundaries."""

from collections import defaultdict
from ipaddress import IPv4Network, collapse_addresses

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows
from tillstream.operators.address_index import (
    AddressIndex,
    explode_blocks,
    host_prefix_bits,
    build_nesting_index,
)
from tillstream.operators.address_ranges import (
    with_block_ranges,
    ranges_to_blocks,
    merge_ranges,
)
from tillstream.operators.lookup import BROADCAST_BYTES

# Generate blocks near the address space limits, the sign boundary and an index cell boundary.
boundary_blocks = st.builds(
    lambda boundary, offset, prefix: IPv4Network(
        ((boundary + offset) % 2**32, prefix), strict=False
    ),
    st.sampled_from([0, 2**31, 10 * 2**24 + 2**16]),
    st.integers(-40, 40),
    st.sampled_from([12, 15, 16, 17, 26, 27, 28, 29, 30, 31, 32]),
)
block_sets = st.sets(boundary_blocks, min_size=15, max_size=80)
FULLY_NESTED = {IPv4Network((0, prefix)) for prefix in range(33)}


def make_blocks_df(spark, blocks):
    rows = [(int(block[0]), block.prefixlen, str(block), 1) for block in blocks]
    return spark.createDataFrame(
        rows, "block_start BIGINT, prefix INT, name STRING, blocks INT"
    )


def get_boundary_addresses(blocks):
    endpoints = {int(block[i]) for block in blocks for i in (0, -1)}
    return sorted(
        {
            (endpoint + offset) % 2**32
            for endpoint in endpoints
            for offset in range(-2, 3)
        }
    )


def find_containing_blocks(blocks, address, with_ends):
    margin = 0 if with_ends else 1
    return [b for b in blocks if int(b[0]) + margin <= address <= int(b[-1]) - margin]


def assert_index_matches_reference(spark, blocks, with_ends):
    addresses_df = spark.createDataFrame(
        [(a,) for a in get_boundary_addresses(blocks)], "ip_value BIGINT"
    )
    index = AddressIndex(make_blocks_df(spark, blocks), ["name"], ["blocks"], with_ends)
    expected = []
    for address in get_boundary_addresses(blocks):
        matches = sorted(
            find_containing_blocks(blocks, address, with_ends),
            key=lambda block: block.prefixlen,
        )
        expected.append(
            (address, str(matches[-1]) if matches else None, len(matches) or None)
        )
    assert_same_rows(index.attach(addresses_df), expected)


@settings(max_examples=6)
@given(blocks=block_sets, with_ends=st.booleans())
@example(blocks=FULLY_NESTED, with_ends=False)
def test_index_returns_longest_prefix_match_and_sums_all_matches(
    spark, blocks, with_ends
):
    assert_index_matches_reference(spark, blocks, with_ends)


def test_index_above_broadcast_threshold_matches_reference(spark, setting):
    setting(BROADCAST_BYTES, 0)
    assert_index_matches_reference(
        spark, {block for block in FULLY_NESTED if block.prefixlen > 10}, with_ends=True
    )


@settings(max_examples=4)
@given(blocks=block_sets, with_ends=st.booleans())
def test_nesting_index_returns_all_containing_blocks(spark, blocks, with_ends):
    addresses_df = spark.createDataFrame(
        [(a,) for a in get_boundary_addresses(blocks)], "ip_value BIGINT"
    )
    duplicated_df = make_blocks_df(spark, [*blocks, *blocks])
    result_df = explode_blocks(
        build_nesting_index(duplicated_df, with_ends).attach(addresses_df)
    )
    expected = [
        (address, int(block[0]), block.prefixlen)
        for address in get_boundary_addresses(blocks)
        for block in find_containing_blocks(blocks, address, with_ends)
    ]
    assert_same_rows(result_df.select("ip_value", "block_start", "prefix"), expected)


def test_host_prefix_bits_mark_prefixes_where_address_is_usable_host(spark):
    def compute_bitmask(address):
        blocks = (IPv4Network((address, prefix), strict=False) for prefix in range(33))
        return sum(
            1 << block.prefixlen
            for block in find_containing_blocks(blocks, address, with_ends=False)
        )

    addresses_df = spark.createDataFrame(
        [(a,) for a in get_boundary_addresses(FULLY_NESTED)], "ip_value BIGINT"
    )
    result_df = addresses_df.select("ip_value", host_prefix_bits(col("ip_value")))
    assert_same_rows(
        result_df,
        [
            (address, compute_bitmask(address))
            for address in get_boundary_addresses(FULLY_NESTED)
        ],
    )


@pytest.mark.parametrize("crowded", ["10.0.0.0/16", "10.0.0.0/22"])
def test_dense_cells_keep_buckets_bounded_and_index_size_linear(spark, crowded):
    blocks = list(IPv4Network(crowded).subnets(new_prefix=30))
    bucket_counts_df = (
        AddressIndex(make_blocks_df(spark, blocks), ["name"])
        ._buckets.rows.groupBy("_bucket")
        .count()
    )
    max_bucket_size, total_rows = bucket_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_bucket_size <= 2**16 // 4 // len(blocks)
    assert total_rows <= 3 * len(blocks)


@given(blocks=block_sets)
@example(blocks={IPv4Network("0.0.0.0/1"), IPv4Network("128.0.0.0/1")})
def test_blocks_from_merged_ranges_match_collapse_addresses(spark, blocks):
    blocks_by_owner = defaultdict(list)
    for block in blocks:
        blocks_by_owner[block.prefixlen % 2].append(block)
    ranges_df = with_block_ranges(
        make_blocks_df(spark, blocks).withColumn("owner", col("prefix") % 2), True
    )
    result_df = ranges_to_blocks(merge_ranges(ranges_df, "owner")).select(
        "owner", "block_start", "prefix"
    )
    expected = [
        (owner, int(block[0]), block.prefixlen)
        for owner in blocks_by_owner
        for block in collapse_addresses(blocks_by_owner[owner])
    ]
    assert_same_rows(result_df, expected)
