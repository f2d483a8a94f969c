"""Test that each approximate query is within its stated error bound of the exact result."""

import math
import random
from datetime import datetime, timedelta
from ipaddress import IPv4Address

import pytest

from tests.support import connect_duckdb, write_archive
from tillstream.plans import estimates, terms


@pytest.fixture(scope="module")
def crowded_archive(tmp_path_factory):
    """Write a synthetic archive with enough distinct buyers to force the sketches to approximate."""
    rng = random.Random(1)

    def generate_purchase():
        casual_buyer = rng.randrange(2**24)
        repeat_buyer = int(rng.paretovariate(0.3))
        buyer = rng.choice([casual_buyer, casual_buyer, repeat_buyer])
        purchase_date = datetime(2019, 4, 1) + timedelta(days=rng.randrange(9))
        address = str(IPv4Address(10 * 2**24 + buyer % 2**24))
        return (
            "atlas",
            rng.expovariate(0.01),
            purchase_date,
            "Books",
            address,
            2019,
            4,
            1,
        )

    return write_archive(
        tmp_path_factory.mktemp("crowded"),
        purchases=[generate_purchase() for _ in range(60_000)],
        networks=[("10.0.0.0/8", 1), ("10.0.0.0/14", 2)],
        countries=[(n, "en", None, None, None, f"Land {n}") for n in (1, 2)],
    )


@pytest.fixture(params=["awkward_archive", "sample", "crowded_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(archive, sql):
    with connect_duckdb(archive) as conn:
        return conn.sql(sql).fetchall()


def assert_buyers_are_close(estimated, exact):
    estimated = {tuple(key): buyers for *key, buyers in estimated.collect()}
    exact = {tuple(key): buyers for *key, buyers in exact}
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_buyers_per_country(spark, archive):
    sql = f"SELECT country, count(*), count(DISTINCT ip_address) FROM {terms.GEOLOCATED_PURCHASES} GROUP BY ALL"
    estimated_df = estimates.approx_buyers_per_country(spark, archive)
    assert_buyers_are_close(estimated_df, run_reference_sql(archive, sql))


def test_rolling_week_buyers(spark, archive):
    sql = f"""
        SELECT product_category, purchase_date::DATE + later::INT,
               count(*), count(DISTINCT ip_address)
        FROM (SELECT *, unnest(range(7)) AS later FROM {terms.DATED_PURCHASES_WITH_VALID_IP})
        GROUP BY ALL HAVING min(later) = 0"""
    estimated_df = estimates.approx_rolling_week_buyers(spark, archive)
    assert_buyers_are_close(estimated_df, run_reference_sql(archive, sql))


def test_daily_price_quantiles(spark, archive):
    sql = """SELECT purchase_date::DATE, product_category, list(price ORDER BY price) FROM purchases
             WHERE isfinite(price) AND purchase_date IS NOT NULL GROUP BY ALL"""
    prices_by_group = {
        (day, category): prices
        for day, category, prices in run_reference_sql(archive, sql)
    }
    estimated_df = estimates.approx_daily_price_quantiles(spark, archive)
    for day, category, n, *quantiles in estimated_df.collect():
        prices = prices_by_group.pop((day, category))
        assert n == len(prices)
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = math.ceil((q + 0.005) * n)
            assert estimate in prices[min_rank - 1 : max_rank]
    assert not prices_by_group


def test_heavy_hitter_addresses(spark, archive):
    sql = f"SELECT ip_address, count(*) FROM purchases WHERE {terms.IS_VALID_IP} GROUP BY ALL"
    exact_counts = dict(run_reference_sql(archive, sql))
    total = sum(exact_counts.values())
    estimated_counts = dict(estimates.approx_heavy_addresses(spark, archive).collect())
    assert {address for address, n in exact_counts.items() if n >= total / 1000} <= set(
        estimated_counts
    )
    for address, estimate in estimated_counts.items():
        assert exact_counts[address] >= total / 2000
        assert abs(estimate - exact_counts[address]) <= total / 2000
