"""Query tests on small synthetic inputs, with hand-computed results for ties, nulls and bounds."""

import math
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, write_archive
from tillstream import plans

DAY = (2019, 4, 4)
NOON = datetime(*DAY, 12)
QUERIES = plans.get_all_queries()
COUNTRIES = [
    (geoname_id, "en", None, None, None, name, 0)
    for geoname_id, name in [
        (1, "Arland"),
        (2, "Borland"),
        (2, "Birland"),
        (3, None),
        (3, ""),
    ]
]


def make_purchase(
    name="atlas", price=1.0, time=NOON, category="Books", address="10.0.0.5", day=DAY
):
    return (name, price, time, category, address, *day)


def block(network, geoname_id=None, registered_country_id=None):
    return (network, geoname_id, registered_country_id, None, 0, 0)


def make_power_of_two_purchases(*addresses):
    return [
        make_purchase(price=2.0**n, address=address)
        for n, address in enumerate(addresses)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return QUERIES[name](
            spark, write_archive(tmp_path, countries=COUNTRIES, **tables)
        )

    return run_query


def test_outliers_exceed_ten_lower_median_absolute_deviations(run):
    # With median 10 and MAD 1, prices 0 and 20 are exactly on the threshold. "tied" has a MAD of 0.
    prices = {
        "spread": [
            -0.01,
            0.0,
            9.0,
            10.0,
            10.0,
            10.0,
            11.0,
            11.0,
            20.0,
            20.005,
            None,
            math.inf,
        ],
        "tied": [5.0, 5.0, 5.0, 5.004, 5.01],
        "few": [1.0, 1.0, 1.0, 99.0],
        None: [1.0] * 5 + [99.0],
    }
    rows = [
        make_purchase(name, price)
        for name, values in prices.items()
        for price in values
    ]
    actual = run("price_outliers", purchases=rows).drop("purchase_date", "ip_address")
    expected = [
        ("spread", -0.01, 10, 1),
        ("spread", 20.005, 10, 1),
        ("tied", 5.01, 5, 0),
    ]
    assert_same_rows(actual, expected)


def test_quantiles_are_not_interpolated(run):
    prices = {
        "four": [4.0, -1.0, 0.005, 0.005],
        None: [7.0, math.nan],
        "none": [None, math.inf],
    }
    prices["five"] = [1.0, 2.0, 3.0, 4.0, 5.0]
    rows = [
        make_purchase(price=price, category=name)
        for name, values in prices.items()
        for price in values
    ]
    expected = [("four", 4, -1, -1, 0.005, 0.005, 4, 4), ("five", 5, 1, 2, 3, 4, 5, 5)]
    actual = run("category_price_quantiles", purchases=rows)
    assert_same_rows(actual, [*expected, (None, 1, *[7] * 6)])


def test_ranking_methods_handle_ties_differently(run):
    sales = [
        ("a", 12, 1.0),
        ("B", 9, 2.0),
        ("b", 9, None),
        ("c", 2, 6.0),
        (None, 20, 1.0),
    ]
    rows = [
        make_purchase(name, price, category=None)
        for name, n, price in sales
        for _ in range(n)
    ]
    assert_same_rows(
        run("product_rank_table", purchases=rows),
        [
            (None, "a", 12, 12.0, 1, 1, 3, 2, 1),
            (None, "B", 9, 18.0, 2, 2, 1, 1, 2),
            (None, "b", 9, None, 2, 2, 1, 4, 3),
            (None, "c", 2, 12.0, 4, 3, 2, 2, 4),
        ],
    )


def test_rolling_window_spans_seven_days(run):
    sales = [("a", 1), ("a", 1), (None, 1), ("b", 7), ("a", 8)]
    rows = [
        make_purchase(category=name, time=datetime(2019, 4, day, 23))
        for name, day in sales
    ]
    expected = [(1, "a", 2, 1, None), (1, None, 1, 2, None)]
    expected += [(7, "a", 2, 1, None), (7, None, 1, 2, None), (7, "b", 1, 3, None)]
    expected += [(8, "a", 1, 1, 1), (8, "b", 1, 2, None)]
    actual = run(
        "rolling_week_top_categories", purchases=[*rows, make_purchase(time=None)]
    )
    assert_same_rows(actual, [(date(2019, 4, day), *rest) for day, *rest in expected])


def test_country_reports_differ_on_block_boundaries_and_overlaps(run):
    networks = [
        block("10.0.0.0/16", 1),
        block("10.0.1.0/24", 2),
        block("10.0.2.7/32", 2),
    ]
    networks += [block("10.1.0.0/24", 3)]
    purchases = make_power_of_two_purchases(
        "10.0.1.5", "10.0.1.0", "10.0.2.7", "10.0.0.0", "10.1.0.1"
    )
    expected = [("Arland", 6, 8, 7), ("Borland", 1, 7, 1), ("Birland", None, None, 1)]
    actual = run("compare_country_reports", purchases=purchases, networks=networks)
    assert_same_rows(actual, [*expected, ("", None, None, 32)])


def test_unlocated_purchase_gets_first_matching_reason(run):
    networks = [
        block(f"10.0.{n}.0/24", geoname_id)
        for n, geoname_id in enumerate([None, 9, 3, 1])
    ]
    networks += [block("10.0.1.0/25"), block("10.0.3.0/25", 9), block("10.0.9.9/32", 1)]
    boundary_ips = ["10.0.3.255", "10.0.9.9"]
    host_ips = [f"10.0.{n}.1" for n in range(4)]
    purchases = make_power_of_two_purchases(
        None, "10.0.3.01", "10.9.0.1", *boundary_ips, *host_ips
    )
    expected = [("bad_address", 2, 3), ("no_block", 1, 4), ("block_end", 2, 24)]
    expected += [
        ("no_location", 1, 32),
        ("unknown_location", 1, 64),
        ("unnamed_location", 1, 128),
    ]
    actual = run("unlocated_purchase_reasons", purchases=purchases, networks=networks)
    assert_same_rows(actual, [*expected, ("located", 1, 256)])


def test_fallback_country_takes_precedence_only_with_longer_prefix(run):
    networks = [
        block("10.0.0.0/16", 2),
        block("10.0.0.0/16", None, 1),
        block("10.0.1.0/24", 3, 1),
    ]
    networks += [block("10.0.2.0/24", 3, 9)]
    purchases = make_power_of_two_purchases(
        "10.0.0.1", "10.0.1.1", "10.0.2.1", "10.0.1.0", "10.1.0.1"
    )
    actual = run(
        "country_spending_with_fallback", purchases=purchases, networks=networks
    )
    assert_same_rows(actual, [("Borland", 3, 0, 13), ("Arland", 1, 1, 2)])


def test_nested_blocks_report_parent_and_root(run):
    networks = [block("0.0.0.0/0", 1), block("10.0.0.9/24", 2), block("10.0.0.0/24", 1)]
    networks += [
        block("10.0.0.255/32", 2),
        block("10.0.1.0/24"),
        block("10.0.1.0/33", 2),
    ]
    assert_same_rows(
        run("nested_blocks", networks=networks),
        [
            ("10.0.0.0/24", "0.0.0.0/0", "0.0.0.0/0", 1, False),
            ("10.0.0.255/32", "10.0.0.0/24", "0.0.0.0/0", 2, True),
            ("10.0.1.0/24", "0.0.0.0/0", "0.0.0.0/0", 1, False),
        ],
    )


def test_block_validation_reports_first_failed_check(run):
    expected = [(None, 1, "malformed"), ("10.0.0.0/08", 1, "malformed")]
    expected += [
        ("10.0.0.0/31", None, "no_hosts"),
        ("10.0.1.0/24", None, "no_location"),
    ]
    expected += [
        ("10.0.2.0/24", 9, "unknown_location"),
        ("10.0.3.0/24", 3, "unnamed_location"),
    ]
    expected += [("10.0.1.7/24", 1, "repeated"), ("10.0.4.7/24", 1, "not_canonical")]
    expected += [("10.0.4.0/30", 2, "ok")]
    networks = [block(network, geoname_id) for network, geoname_id, _ in expected]
    assert_same_rows(run("validate_networks", networks=networks), expected)


def test_retention_weeks_start_on_monday(run):
    sunday = datetime(2019, 4, 7, 23, 59, 59)
    monday = datetime(2019, 4, 8)
    visits = [
        ("10.0.0.1", sunday),
        ("10.0.0.1", monday),
        ("10.0.0.1", monday),
        ("10.0.0.2", NOON),
    ]
    visits += [
        ("10.0.0.3", monday),
        ("10.0.0.3", datetime(2019, 4, 22)),
        ("10.0.0.4", None),
    ]
    rows = [
        make_purchase(address=address, time=time)
        for address, time in [*visits, ("junk", NOON)]
    ]
    expected = [(1, 0, 2, 1.0), (1, 1, 1, 0.5), (8, 0, 1, 1.0), (8, 2, 1, 1.0)]
    actual = run("weekly_address_retention", purchases=rows)
    assert_same_rows(actual, [(date(2019, 4, day), *rest) for day, *rest in expected])


def test_buyer_overlap_counts_only_valid_addresses(run):
    purchases = [
        make_purchase(),
        make_purchase(),
        make_purchase(address="junk"),
        make_purchase(category=None),
    ]
    partner = [
        make_purchase(),
        make_purchase(address="junk"),
        make_purchase(address="10.0.0.6"),
    ]
    partner_with_ids = [(n, *row[:5]) for n, row in enumerate(partner)]
    actual = run(
        "shop_buyer_overlap", purchases=purchases, partner_purchases=partner_with_ids
    )
    assert_same_rows(actual, [("Books", 3, 3, 1, 2, 1), (None, 1, 0, 1, 0, 0)])


def test_complaint_spending_at_risk_includes_both_shops(run):
    reported_ips = ["10.0.0.5", " 10.0.0.5 ", "10.0.0.7", "junk", None]
    actual = run(
        "complaints_by_country",
        purchases=make_power_of_two_purchases(
            "10.0.0.5", "10.0.0.6", "10.9.0.1", "junk"
        ),
        partner_purchases=[(1, *make_purchase(price=16.0)[:5])],
        fraud_complaints=[
            (n, address, NOON.date()) for n, address in enumerate(reported_ips)
        ],
        networks=[block("10.0.0.0/24", 1)],
    )
    assert_same_rows(actual, [("Arland", 2, 1, 2, 17), (None, 1, 0, 0, None)])


def test_categories_are_sorted_by_spending(run):
    expected = [
        ("z", 9.0),
        (None, 2.0),
        ("B", 2.0),
        ("a", 2.0),
        ("m", -1.0),
        ("c", None),
    ]
    rows = [
        make_purchase(price=price, category=category)
        for category, price in reversed(expected)
    ]
    assert run("categories_by_spending", purchases=rows).collect() == expected


def test_deduplication_keeps_earliest_partition_with_extreme_values(run):
    int_min, int_max = -(2**31), 2**31 - 1
    days = {
        "a": [(2019, 40_000, 1), (2020, 1, 1)],
        "b": [(int_min, int_max, int_max), (0, int_min, int_min)],
    }
    days["c"] = [(int_max, int_min, int_max), (int_max, int_min + 1, int_min)]
    rows = [
        make_purchase(name, day=day)
        for name, partitions in days.items()
        for day in partitions
    ]
    actual = run("dedupe_purchases", purchases=rows).select(
        "product_name", "year", "month", "day"
    )
    assert_same_rows(
        actual, [(name, *partitions[0]) for name, partitions in days.items()]
    )


def test_recovers_malformed_lines_by_anchoring_on_timestamp(run):
    time = "2019-04-04 12:00:00"
    recovered = {
        f"a,b,-12,345,678.00,{time},c,d,e": ("a,b", -12345678.0, NOON, "c", "d"),
        f"1,234,567.00,{time},c,d": ("1", 234567.0, NOON, "c", "d"),
        f"a,1234,567,890.00,{time},c,d": ("a,1234", 567890.0, NOON, "c", "d"),
        f"a,1,-234,567.00,{time},c,d": ("a,1", -234567.0, NOON, "c", "d"),
        f"a,1,234.5,{time},c,d": ("a,1", 234.5, NOON, "c", "d"),
        f",x,{time.replace(' ', 'T')}.25,,": (None, None, NOON, None, None),
    }
    unrecoverable = ["junk", f"a,{time},c,d", f"a,1,{time},c", f"a,1,{time},{time},c,d"]
    unrecoverable += ["a,1,2019-02-29T12:00:00,c,d"]
    lines = [*recovered, *unrecoverable, "  ", f"a,x,{time},c,d"]
    expected = [("recovered", *values) for values in recovered.values()]
    expected += [("quarantined", *[None] * 5)] * len(unrecoverable)
    actual = run(
        "recover_broken_lines",
        event_lines=[(n, NOON, line) for n, line in enumerate(lines)],
    )
    assert_same_rows(actual, [(n, *row) for n, row in enumerate(expected)])
