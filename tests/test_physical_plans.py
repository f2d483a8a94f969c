"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan
from tillstream import plans
from tillstream.analytics import geolocation
from tillstream.operators.lookup import BROADCAST_BYTES
from tillstream.sources.archive import read_tables

QUERIES = plans.get_all_queries()


@pytest.fixture
def plan(spark, sample):
    return lambda name: get_physical_plan(QUERIES[name](spark, sample))


@pytest.mark.parametrize(
    "name", ["lookup_ip_country", "ip_range_matches", "top_countries_all"]
)
def test_range_joins_use_hash_joins_and_parse_each_address_once(plan, name):
    physical_plan = plan(name)
    assert not re.search("NestedLoop|Cartesian|Python", physical_plan)
    assert sum("RLIKE(ip_address" in line for line in physical_plan.splitlines()) == 1


def test_country_report_prunes_columns_and_shuffles_only_aggregates(plan):
    physical_plan = plan("top_countries")
    assert "ReadSchema: struct<price:double,ip_address:string>" in physical_plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", physical_plan) == ["country"]
    assert "TakeOrderedAndProject(limit=10" in physical_plan


@pytest.mark.parametrize("name", ["top_countries", "top_countries_all"])
def test_large_index_join_scans_once_and_preaggregates_by_address(
    spark, sample, setting, name
):
    setting(BROADCAST_BYTES, 0)
    report_df = QUERIES[name](spark, sample)
    physical_plan = get_physical_plan(report_df)
    assert (
        physical_plan.count("ip_address:string>") == 1 and "_salt" not in physical_plan
    )
    assert re.search(
        r"SortMergeJoin \[_bucket.*keys=\[ip_value.*ip_address:string>",
        physical_plan,
        re.S,
    )
    assert_matches_sql(report_df, plans.get_reference_sql(QUERIES[name]), sample)


def test_small_batch_avoids_broadcasting_or_shuffling_large_index(
    spark, sample, setting
):
    setting(BROADCAST_BYTES, 2000)
    purchases_df, *geo_tables = read_tables(
        spark, sample, "purchases", "networks", "countries"
    )
    index = geolocation.build_country_index(*geo_tables)
    batch_df = purchases_df.limit(10).checkpoint()
    geolocated_df = geolocation.geolocate_batch(batch_df, index)
    assert not index.fits_broadcast and "SortMergeJoin" not in get_physical_plan(
        geolocated_df
    )
    assert_same_rows(geolocated_df, geolocation.with_country(batch_df, *geo_tables))


@pytest.mark.parametrize(
    "name",
    [
        "top_products",
        "third_product_count",
        "third_product_dense",
        "third_product_spending",
    ],
)
def test_product_reports_scan_once_and_limit_before_shuffle(spark, sample, name):
    report_df = QUERIES[name](spark, sample)
    report_df.collect()
    final_plan = get_physical_plan(report_df).partition("== Initial Plan ==")[0]
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*3, Partial", final_plan
    )
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    ["address_sessions", "address_bursts", "address_profiles", "dedupe_purchases"],
)
def test_purchases_are_partially_aggregated_before_first_shuffle(plan, name):
    assert "partial_count" in plan(name).rpartition("Exchange")[2]


def test_filters_are_pushed_down_to_parquet_scan(plan):
    physical_plan = plan("regularly_priced")
    assert (
        "PushedFilters: [IsNotNull(price), GreaterThanOrEqual(price,0.0)"
        in physical_plan
    )
