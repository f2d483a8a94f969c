"""Test that every query with DuckDB reference SQL returns exactly the same rows as that SQL."""

import pytest

from tests.support import assert_matches_sql
from tillstream import plans
from tillstream.operators.lookup import BROADCAST_BYTES

QUERIES = plans.get_all_queries()
QUERIES_WITH_SPECS = [
    name for name, query in QUERIES.items() if plans.get_reference_sql(query)
]
END_TO_END_QUERIES = [
    name
    for name in QUERIES_WITH_SPECS
    if not QUERIES[name].__module__.endswith("_steps")
]
# These queries inspect data or files while building their plan, so empty input is a special case.
DATA_DEPENDENT_QUERIES = [
    "append_landed_days",
    "continent_spending_rollup",
    "estimate_open_days",
    "heavy_subnets",
    "hourly_purchase_profile",
    "infer_geodata_schema",
    "ingest_events_by_day",
    "load_purchases_table",
    "product_affinity_groups",
    "refresh_warehouse",
    "repair_misfiled_purchases",
    "retire_old_days",
    "stream_locate_with_new_release",
    "upsert_daily_totals",
]
# These queries pre-aggregate purchases by IP address when the IP index is too large to broadcast.
INDEXED_QUERIES = [
    "compare_country_reports",
    "country_spending_with_fallback",
    "daily_top_countries",
    "flagged_network_spending",
    "geodata_release_impact",
    "top_uncovered_subnets",
    "unlocated_purchase_reasons",
]


def assert_matches_spec(spark, archive_path, query_name):
    query = QUERIES[query_name]
    assert_matches_sql(
        query(spark, archive_path), plans.get_reference_sql(query), archive_path
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_matches_spec_on_edge_cases(spark, awkward_archive, name):
    assert_matches_spec(spark, awkward_archive, name)


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_spec_on_sample_data(spark, sample, name):
    assert_matches_spec(spark, sample, name)


@pytest.mark.parametrize("name", INDEXED_QUERIES)
def test_matches_spec_without_broadcasting(spark, awkward_archive, setting, name):
    setting(BROADCAST_BYTES, 0)
    assert_matches_spec(spark, awkward_archive, name)


@pytest.mark.parametrize("name", DATA_DEPENDENT_QUERIES)
def test_matches_spec_on_empty_tables(spark, empty_archive, name):
    assert_matches_spec(spark, empty_archive, name)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SPECS)))
def test_queries_without_specs_return_no_rows_on_empty_tables(
    spark, empty_archive, name
):
    assert QUERIES[name](spark, empty_archive).collect() == []
