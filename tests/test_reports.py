"""Test the reports on datasets small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, make_purchases_df
from tillstream import schemas
from tillstream.analytics import (
    baskets,
    buyers,
    countries,
    geolocation,
    packing,
    quality,
    sales,
    subnets,
)
from tillstream.analytics.sales import CATEGORY, PRODUCT

COUNTS = {
    "Books": {"atlas": 12, "diary": 10, "novel": 9, "primer": 2},
    "Music": {"banjo": 5, "cello": 4, "flute": 4, "organ": 1},
    "Sports": {"glove": 3, "kayak": 2, "racket": 1, "skate": 1},
    "Watches": {"strap": 2, None: 1},
}
BLOCKS = {
    "1.0.0.0/24": 1,
    "1.0.1.0/24": 2,
    "10.0.0.0/8": 3,
    "128.0.0.0/30": 1,
    "192.168.1.0/24": 2,
    "198.51.100.0/24": 4,
    "203.0.113.0/25": None,
    "203.0.113.128/26": 9,
    "203.0.113.254/31": 1,
}
# The n-th address has a purchase priced at 2^n, so a wrong total identifies the misattributed row.
ADDRESSES = [
    "1.0.0.0",
    "1.0.0.1",
    "1.0.0.254",
    "1.0.0.255",
    "1.0.1.7",
    "10.200.3.4",
    "128.0.0.1",
]
ADDRESSES += [
    "192.168.1.1",
    "198.51.100.9",
    "203.0.113.5",
    "203.0.113.130",
    "203.0.113.254",
]
ADDRESSES += ["0.0.0.0"]
NOON = datetime(2019, 4, 4, 12)


@pytest.fixture(scope="module")
def sold(spark):
    rows = [
        {CATEGORY: category, PRODUCT: name}
        for category, counts in COUNTS.items()
        for name, count in counts.items()
        for _ in range(count)
    ]
    return sales.aggregate_totals(make_purchases_df(spark, rows), CATEGORY, PRODUCT)


def make_geo_tables(spark, extra_blocks=()):
    purchase_rows = [
        {"ip_address": address, "price": 2.0**n} for n, address in enumerate(ADDRESSES)
    ]
    country_rows = [(1, "Arland"), (2, "North Land"), (3, "Isles, Outer"), (4, None)]
    return (
        make_purchases_df(spark, purchase_rows),
        spark.createDataFrame(
            [*BLOCKS.items(), *extra_blocks], "network STRING, geoname_id BIGINT"
        ),
        spark.createDataFrame(country_rows, "geoname_id BIGINT, country_name STRING"),
    )


def names(report_df):
    return {row[1] for row in report_df.collect()}


def collect_top_countries(country_totals_df):
    return [tuple(row) for row in countries.top_countries(country_totals_df).collect()]


def test_third_ranked_products_depend_on_ranking_method(sold):
    tied_products = {"racket", "skate"}
    assert names(sales.products_at_dense_rank(sold)) == {
        "atlas",
        "organ",
        *tied_products,
    }
    numeric_rank_df = sales.products_at_dense_rank(sold, counts_as_text=False)
    assert names(numeric_rank_df) == {"novel", "organ", *tied_products}
    assert names(sales.products_by_count(sold, first=3)) == {"novel", *tied_products}
    assert names(sales.products_by_spending(sold, first=3)) == {"novel", *tied_products}


def test_top_products_keep_all_ties(sold):
    all_products = {name for counts in COUNTS.values() for name in counts}
    assert all_products - names(sales.products_by_count(sold)) == {"primer", "organ"}


def test_null_product_names_are_counted_unless_excluded(sold):
    for totals_df, watches_count in ((sold, 3), (sales.zero_unnamed_totals(sold), 2)):
        report = sales.top_categories(sales.roll_up(totals_df, CATEGORY)).collect()
        assert report == [
            ("Books", 33),
            ("Music", 14),
            ("Sports", 7),
            ("Watches", watches_count),
        ]


@pytest.mark.parametrize("pages", [1, 3])
def test_packed_counts_round_trip_for_any_page_count(sold, pages):
    expected = [
        (c, name, str(n)) for c in COUNTS for name, n in COUNTS[c].items() if name
    ]
    assert_same_rows(packing.unpack(packing.pack(sold, pages)), expected)


def test_country_reports_exclude_cidr_boundary_addresses(spark):
    named_totals = [("North Land", 144), ("Arland", 70), ("Isles, Outer", 32)]
    assert (
        collect_top_countries(countries.country_totals(*make_geo_tables(spark)))
        == named_totals
    )
    assert collect_top_countries(
        countries.all_match_totals(*make_geo_tables(spark))
    ) == [("", 256), *named_totals]


@pytest.mark.parametrize("rule", [countries.country_totals, countries.all_match_totals])
def test_cidr_boundary_addresses_can_be_included(spark, rule):
    assert ("Arland", 2127) in collect_top_countries(
        rule(*make_geo_tables(spark), with_ends=True)
    )


def test_nested_cidr_blocks_resolve_to_longest_named_prefix_or_all_matches(spark):
    tables = make_geo_tables(spark, [("10.200.0.0/16", 1), ("10.200.3.0/24", 4)])
    best_match_df = (
        geolocation.with_country(*tables).where("price = 32").select("country")
    )
    all_matches_df = (
        geolocation.join_all_country_matches(*tables)
        .where("price = 32")
        .select("country_name")
    )
    assert_same_rows(best_match_df, [("Arland",)])
    assert_same_rows(all_matches_df, [("Arland",), ("Isles, Outer",), (None,)])


def test_catch_all_cidr_block_matches_all_but_boundary_addresses(spark):
    geolocated_df = geolocation.with_country(
        *make_geo_tables(spark, [("0.0.0.0/0", 3)])
    )
    assert_same_rows(
        geolocated_df.where("country IS NULL").select("ip_address"), [("0.0.0.0",)]
    )


def test_ip_range_gaps_are_filled_only_between_blocks_of_same_country(spark):
    adjacent_blocks = [
        ("203.0.112.0/24", 3),
        ("203.0.113.192/27", 3),
        ("203.0.114.0/24", 2),
    ]
    assert collect_top_countries(
        countries.inferred_country_totals(*make_geo_tables(spark, adjacent_blocks))
    ) == [("Isles, Outer", 1536)]


def test_gap_equal_to_timeout_continues_session(spark):
    timestamps = [NOON + timedelta(minutes=m) for m in (0, 0, 30, 60)] + [
        NOON + timedelta(seconds=5401)
    ]
    sessions_df = buyers.sessionize(
        make_purchases_df(spark, [{"purchase_date": ts} for ts in timestamps])
    )
    expected = [(NOON, timestamps[3], 4, 4.0), (timestamps[4], timestamps[4], 1, 1.0)]
    assert_same_rows(sessions_df.drop("ip_address"), expected)


def test_burst_is_detected_across_time_bucket_boundary(spark):
    boundary = datetime(1970, 1, 1) + timedelta(minutes=1000 * 25_000)
    start_times = {
        f"10.0.0.{n}": boundary + timedelta(seconds=15 * n - 90) for n in range(12)
    }
    rows = [
        {"ip_address": address, "purchase_date": start + timedelta(seconds=6 * n)}
        for address, start in start_times.items()
        for n in range(11)
    ]
    tenth_purchase_offset = timedelta(seconds=54)
    expected = [
        (address, 10, start + tenth_purchase_offset, 11)
        for address, start in start_times.items()
    ]
    assert_same_rows(buyers.detect_bursts(make_purchases_df(spark, rows)), expected)


def test_heavy_hitter_is_not_double_counted_in_parent_subnet(spark):
    addresses = (
        ["10.0.0.1"] * 5 + [f"10.0.0.{n}" for n in (0, 2, 3)] + ["200.0.0.1", "junk"]
    )
    heavy_hitters_df = subnets.find_heavy_hitters(
        make_purchases_df(spark, [{"ip_address": ip} for ip in addresses]), one_in=3
    )
    assert_same_rows(heavy_hitters_df, [("10.0.0.1/32", 5, 5), ("10.0.0.0/30", 3, 8)])


def test_pair_counts_are_exact_when_most_addresses_are_invalid(spark):
    addresses = [f"10.0.0.{n}" for n in range(3)]
    rows = [
        {"ip_address": address, PRODUCT: name} for address in addresses for name in "ab"
    ]
    rows += [{"ip_address": f"junk {n}"} for n in range(200)]
    pairs_df = baskets.find_frequent_pairs(make_purchases_df(spark, rows), one_in=10)
    assert_same_rows(pairs_df, [("a", "b", 3, 3, 3, 3)])


def test_deduplicate_keeps_earliest_partition_even_with_invalid_date(spark):
    partitions = [
        (-1, 12, 31),
        (2019, -1, 99),
        (2019, 0, 0),
        (2019, 2, -3),
        (2019, 13, 1),
    ]
    rows = [
        {PRODUCT: str(start), **dict(zip(schemas.DAY_COLUMNS, partition))}
        for start in range(len(partitions))
        for partition in partitions[start:]
    ]
    deduplicated_df = quality.deduplicate(make_purchases_df(spark, rows)).select(
        *schemas.DAY_COLUMNS, "copies"
    )
    assert_same_rows(
        deduplicated_df,
        [(*partition, len(partitions) - n) for n, partition in enumerate(partitions)],
    )


def test_duplicate_file_detection_uses_line_order_not_line_numbers(spark):
    files = {
        1: ("aab", [1, 2, 3]),
        2: ("aab", [7, 5000, 90000]),
        3: ("aba", [1, 2, 3]),
        4: ("b", [3]),
    }
    rows = [
        (file_id, date(2019, 4, 4), line_number, line)
        for file_id, (lines, line_numbers) in files.items()
        for line, line_number in zip(lines, line_numbers)
    ]
    actual_df = quality.find_duplicate_files(
        spark.createDataFrame(rows, schemas.LANDED_LINES)
    )
    expected = [(1, 3, 1, 2), (2, 3, 1, 2), (3, 3, 3, 1), (4, 1, 4, 1)]
    assert_same_rows(actual_df.drop("folder_date"), expected)
