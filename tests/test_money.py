import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tillstream.functions import money


def make_prices_df(spark, prices):
    return spark.createDataFrame([(price,) for price in prices], "price DOUBLE")


def test_prices_round_half_up_from_decimal_representation(spark):
    prices = [1.005, 2.675, -2.675, 0.004, -0.004, 19.99, 1e-9, 9e15]
    cents = [
        row[0]
        for row in make_prices_df(spark, prices)
        .select(money.cents(col("price")))
        .collect()
    ]
    assert cents == [101, 268, -268, 0, 0, 1999, 0, 9 * 10**17]


def test_total_is_null_when_all_prices_are_invalid(spark):
    prices_df = make_prices_df(
        spark, [None, math.nan, math.inf, -math.inf, 1e16, -1e300]
    )
    assert prices_df.agg(money.spending(col("price"))).first()[0] is None


def test_totals_stay_exact_beyond_bigint_range(spark):
    total = (
        make_prices_df(spark, [9e15] * 100 + [0.01])
        .agg(money.total_cents(col("price")))
        .first()[0]
    )
    assert total == 9 * 10**19 + 1


@given(thousandths=st.lists(st.integers(-(10**14), 10**14), min_size=20))
def test_totals_match_decimal_arithmetic(spark, thousandths):
    expected = sum(
        (Decimal(n) / 10).quantize(Decimal(1), ROUND_HALF_UP) for n in thousandths
    )
    prices_df = make_prices_df(spark, [n / 1000 for n in thousandths])
    assert prices_df.agg(money.total_cents(col("price"))).first()[0] == expected
