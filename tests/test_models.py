"""Evaluate the models on held-out data."""

import random
import zlib
from datetime import date, datetime, timedelta

import pytest

from tests import measures
from tests.measures import compute_metrics
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_purchases_df,
    get_sample_archive_path,
)
from tillstream.analytics.sales import CATEGORY, PRODUCT
from tillstream.models import (
    arrivals,
    behaviour,
    categories,
    demand,
    recommend,
    suspicion,
)
from tillstream.plans import predictions
from tillstream.schemas import EVENT_LINES
from tillstream.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from tillstream.sources.archive import read_table

METRICS_SQL_BY_QUERY = {
    "forecast_category_demand": measures.FORECAST_METRICS_SQL,
    "segment_addresses": measures.SEGMENT_METRICS_SQL,
    "recommend_products": measures.RECOMMENDATION_METRICS_SQL,
    "score_proxy_addresses": measures.PROXY_METRICS_SQL,
}


def quality(spark, archive_path, query_name):
    metrics = compute_metrics(
        getattr(predictions, query_name)(spark, archive_path),
        archive_path,
        METRICS_SQL_BY_QUERY[query_name],
    )
    assert metrics["sound"] and metrics["whole"]
    return metrics


@pytest.mark.parametrize("name", METRICS_SQL_BY_QUERY)
def test_results_are_valid_and_complete_on_edge_cases(spark, awkward_archive, name):
    quality(spark, awkward_archive, name)


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    metrics = quality(spark, sample, "forecast_category_demand")
    assert metrics["error"] < metrics["naive_error"]


def test_forecast_does_not_leak_future_data(spark, sample):
    purchases_df = read_table(spark, sample, "purchases")
    forecast_start = date(2019, 4, 1)
    history_df = purchases_df.where(f"date(purchase_date) < '{forecast_start}'")
    actual_df, expected_df = (
        demand.forecast_categories(df, forecast_start)
        for df in (purchases_df, history_df)
    )
    assert_same_rows(actual_df.drop("actual"), expected_df.drop("actual"))


def test_open_day_estimates_beat_partial_counts(spark, sample):
    days = (
        predictions.estimate_open_days(spark, sample)
        .where("usual_share > 0.1")
        .collect()
    )
    estimate_error, baseline_error = (
        sum(abs(day[column] - day.settled) for day in days)
        for column in ("estimate", "arrived")
    )
    assert estimate_error < baseline_error / 3


def test_forecast_uses_old_history_and_is_robust_to_outlier_dates(spark):
    forecast_start = date(2019, 4, 8)
    old_timestamps = [
        datetime(2019, 4, 8) - timedelta(days=57 + n // 20) for n in range(35 * 20)
    ]
    rows = [
        {"purchase_date": ts}
        for ts in [*old_timestamps, datetime(1970, 1, 1), datetime(2019, 4, 7)]
    ]
    forecasts = demand.forecast_categories(
        make_purchases_df(spark, rows), forecast_start
    ).collect()
    assert [row.forecast for row in forecasts] == pytest.approx([20] * 7, abs=0.1)


def test_nowcast_accounts_for_lines_arriving_thirty_days_late(spark):
    days = [date(2019, 3, 1) + timedelta(days=n) for n in range(39)]
    rows = [
        (
            0,
            datetime.combine(day, datetime.min.time()) + timedelta(days=delay),
            f"a,{day} 10:00:00,",
        )
        for day in days
        for delay in (1, 1, 1, 30)
    ]
    nowcast_df = arrivals.nowcast_recent_days(
        spark.createDataFrame(rows, EVENT_LINES), days[-1]
    )
    assert_same_rows(nowcast_df, [(day, 3, 0.75, 4.0, 4) for day in days[-30:-1]])


def test_facet_distributions_keep_two_hundred_categories_distinct(spark):
    rows = [{CATEGORY: f"c{n}"} for n in range(200)]
    distributions_df = behaviour.compute_facet_distributions(
        make_purchases_df(spark, rows), "categories"
    )
    assert_same_rows(
        distributions_df.select("value", "share"),
        [(f"c{n}", 1 / 200) for n in range(200)],
    )


def test_segments_explain_purchase_mix_variance(spark, sample):
    metrics = quality(spark, sample, "segment_addresses")
    assert metrics["segments"] == list(range(8))
    assert metrics["unexplained"] <= 0.75


def test_recommendations_beat_popularity_baseline(spark, sample):
    metrics = quality(spark, sample, "recommend_products")
    assert metrics["hits"] >= 1.2 * metrics["baseline_hits"] >= 120


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(2)
    category_by_product = {f"p{n:03}": f"c{n % 5 % 3}" for n in range(250)}
    basket_sizes = (1, 2, 3, 5, 8, 13, 100, 230, 247, 250)
    baskets = {
        f"10.0.0.{n}": rng.sample(list(category_by_product), n) for n in basket_sizes
    }
    baskets |= {
        f"10.0.1.{n}": list(category_by_product)[:n]
        for n in (60, 63, 64, 65, 66, 127, 128, 129)
    }
    buyer_counts = {
        product: sum(product in basket for basket in baskets.values())
        for product in category_by_product
    }

    def score_product(basket, product):
        category_products = [
            other
            for other in category_by_product
            if category_by_product[other] == category_by_product[product]
        ]
        affinity = len(set(basket) & set(category_products)) * (
            buyer_counts[product] / sum(map(buyer_counts.get, category_products))
        )
        return affinity + recommend.AVERAGE_PURCHASES * (
            buyer_counts[product] / sum(buyer_counts.values())
        )

    expected = []
    for address, basket in baskets.items():
        candidates = sorted(
            (-score_product(basket, product), product)
            for product in category_by_product
            if product not in basket
        )
        expected += [
            (address, rank, product)
            for rank, (_, product) in enumerate(candidates[:5], 1)
        ]
    rows = [
        {"ip_address": ip, PRODUCT: p, CATEGORY: category_by_product[p]}
        for ip in baskets
        for p in baskets[ip]
    ]
    assert_same_rows(
        recommend.recommend_products(make_purchases_df(spark, rows)), expected
    )


def test_recommendation_partitions_scale_with_history_size(spark, setting, monkeypatch):
    setting(SHUFFLE_PARTITIONS_KEY, 2)
    rows = [
        {"ip_address": f"10.0.0.{n // 2}", PRODUCT: f"p{n % 23}"} for n in range(400)
    ]
    small_df = make_purchases_df(spark, rows[:100])
    large_df = make_purchases_df(spark, rows)
    expected = recommend.recommend_products(large_df).collect()

    monkeypatch.setattr(recommend, "_CANDIDATES_PER_TASK", 125)
    result_dfs = [
        recommend.recommend_products(history_df) for history_df in (small_df, large_df)
    ]
    assert [df.rdd.getNumPartitions() for df in result_dfs] == [4, 16]
    assert_same_rows(result_dfs[1], expected)
    assert get_shuffle_partitions(spark) == 2


def test_categories_of_held_out_products_are_predicted(spark, sample):
    predictions_df = predictions.predict_missing_category(spark, sample)
    metrics = compute_metrics(predictions_df, sample, measures.CATEGORY_METRICS_SQL)
    assert metrics["sound"] and metrics["accuracy"] >= 0.8

    with connect_duckdb(sample) as connection:
        product_labels = connection.sql(
            """SELECT product_name, first(c ORDER BY n DESC, c) FILTER (c <> '')
               FROM (SELECT product_name, product_category AS c, count(*) AS n FROM purchases
                     WHERE product_name <> '' GROUP BY ALL) GROUP BY product_name"""
        ).fetchall()
    expected = [
        (name, label)
        for name, label in product_labels
        if label is None or zlib.crc32(name.encode()) % 5 == 0
    ]
    assert_same_rows(predictions_df.drop("predicted_category"), expected)


def test_out_of_vocabulary_name_falls_back_to_majority_category(spark):
    training_rows = [
        ("red mug", "Pottery"),
        ("tall mug", "Pottery"),
        ("red Lamp", "Lighting"),
    ]
    train_df = spark.createDataFrame(training_rows, [PRODUCT, "category"])
    test_df = spark.createDataFrame([("old lamp: refill",), ("?",)], [PRODUCT])
    expected = [("old lamp: refill", "Lighting"), ("?", "Pottery")]
    assert_same_rows(categories.classify(train_df, test_df), expected)
    untrained_predictions_df = categories.classify(train_df.limit(0), test_df)
    assert_same_rows(untrained_predictions_df, [(name, None) for name, _ in expected])


def test_held_out_proxies_outscore_other_addresses(spark, sample):
    assert quality(spark, sample, "score_proxy_addresses")["pairs_won"] >= 0.75


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    rng = random.Random(4)

    def make_normal_purchase(address):
        ts = datetime(2019, 4, 1) + timedelta(
            days=rng.randrange(28), hours=rng.uniform(9, 21)
        )
        product_fields = {"price": rng.uniform(0, 100), CATEGORY: rng.choice("abc")}
        return {"ip_address": address, "purchase_date": ts} | product_fields

    anomalies = {
        "pace": lambda n: {"purchase_date": datetime(2019, 4, 1, 9 + n % 4 * 3)},
        "hours": lambda n: {
            "purchase_date": datetime(2019, 4, 1, 3) + timedelta(days=n)
        },
        "prices": lambda n: {"price": 299.0},
        "categories": lambda n: {CATEGORY: "z"},
    }
    rows = [make_normal_purchase(f"10.0.0.{n % 200}") for n in range(3000)] + [
        make_normal_purchase("10.0.2.1")
    ]
    for i, make_anomaly in enumerate(anomalies.values()):
        rows += [
            make_normal_purchase(f"10.0.1.{i}") | make_anomaly(n) for n in range(60)
        ]

    ranked_rows = (
        suspicion.score_anomalies(make_purchases_df(spark, rows))
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in ranked_rows] == list(range(1, 206))
    expected = {(f"10.0.1.{i}", reason) for i, reason in enumerate(anomalies)}
    assert {(row.ip_address, row.reason) for row in ranked_rows[:4]} == expected


def test_price_outliers_and_rare_categories_are_anomalous(spark):
    rng = random.Random(5)

    def make_normal_purchase(address):
        product_fields = {
            "price": rng.uniform(0, 300),
            CATEGORY: f"c{rng.randrange(200)}",
        }
        return {"ip_address": address} | product_fields

    anomalies = [{"price": -5000.0}, {"price": 30_000.0}, {CATEGORY: "rare"}]
    rows = [make_normal_purchase(f"10.0.0.{n % 250}") for n in range(5000)]
    rows += [
        make_normal_purchase(f"10.0.1.{n}") | anomaly
        for n, anomaly in enumerate(anomalies)
        for _ in range(10)
    ]
    ranked_df = suspicion.score_anomalies(make_purchases_df(spark, rows)).where(
        "place <= 3"
    )
    expected = [
        ("10.0.1.0", "prices"),
        ("10.0.1.1", "prices"),
        ("10.0.1.2", "categories"),
    ]
    assert_same_rows(ranked_df.select("ip_address", "reason"), expected)


def test_review_yield_counts_addresses_with_complaints_at_each_cutoff(spark):
    ranked_df = spark.createDataFrame(
        [(f"a{n}", n) for n in range(1, 7)], ["ip_address", "place"]
    )
    complaints_df = spark.createDataFrame(
        [("a2",), (" a2",), ("a4 ",), (None,)], ["ip_address"]
    )
    yield_df = suspicion.compute_review_yield(
        suspicion.with_complaints(ranked_df, complaints_df)
    )
    assert_same_rows(yield_df, [(1, 0, 0.0), (2, 1, 1.5), (4, 2, 1.5), (6, 2, 1.0)])


def test_most_anomalous_partner_addresses_have_higher_complaint_rate(spark):
    yield_df = predictions.fraud_review_yield(spark, get_sample_archive_path("sf0.1"))
    assert yield_df.where("reviewed = 128").first().lift > 2
