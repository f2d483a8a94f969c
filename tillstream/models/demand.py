"""Forecast daily demand per category as weekly seasonality multiplied by a linear trend.

Seasonality is pooled across categories, so it is reliable even for small ones. Each category's
level and slope are fitted by weighted least squares over its whole history. That takes only two
sums over its daily counts, so all categories are fitted in one aggregation.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    sequence,
)

from tillstream.analytics.sales import CATEGORY
from tillstream.analytics.trends import daily_totals
from tillstream.scratch import checkpoint

# Slopes are shrunk towards zero, with a prior that demand drifts by about this fraction per day.
_TYPICAL_DRIFT = 0.01
# A day below this fraction of typical traffic probably indicates a bad date or an outage.
_LOW_TRAFFIC_RATIO = 0.3


def forecast_categories(
    purchases: DataFrame, first_day: date, days: int = 7, half_life_days: float = 56
) -> DataFrame:
    """Return ``forecast`` and ``actual`` purchases per category for ``days`` days from ``first_day``.

    The model is fitted on all purchases strictly before ``first_day``. Day weights decay
    exponentially with a half-life of ``half_life_days``. ``t`` is the day offset from ``first_day``.
    """
    t, count = col("t"), col("purchases")
    daily = checkpoint(
        daily_totals(purchases.where(col(CATEGORY) != "")).select(
            CATEGORY, datediff("purchase_day", lit(first_day)).alias("t"), count
        )
    )
    # Safe to collect: at most one row per calendar day.
    history = daily.where(t < 0).groupBy(t).agg(F.sum(count)).orderBy(t).collect()
    day_offsets, traffic = np.array(history, np.int64).reshape(-1, 2).T
    weights = _compute_day_weights(day_offsets, traffic, half_life_days)

    seasonality = _estimate_weekly_seasonality(day_offsets, traffic, weights)
    exposures = weights * seasonality[day_offsets % 7]
    total_exposure = exposures.sum() or 1.0
    t_mean = exposures @ day_offsets / total_exposure
    t_sum_squares = exposures @ (day_offsets - t_mean) ** 2

    weights_df = purchases.sparkSession.createDataFrame(
        pa.table({"t": day_offsets, "weight": weights})
    )
    weighted_count = count * col("weight")
    level = F.sum(weighted_count) / total_exposure
    inverse_penalty = level * _TYPICAL_DRIFT**2
    slope = (
        F.sum(weighted_count * (t - t_mean))
        * inverse_penalty
        / (inverse_penalty * t_sum_squares + 1)
    )
    trend = greatest(col("level") + col("slope") * (t - t_mean), lit(0.0))
    return (
        daily.join(broadcast(weights_df), "t")
        .groupBy(CATEGORY)
        .agg(level.alias("level"), slope.alias("slope"))
        .withColumn("t", explode(sequence(lit(0), lit(days - 1))))
        .join(daily, [CATEGORY, "t"], "left")
        .select(
            CATEGORY,
            date_add(lit(first_day), t).alias("forecast_day"),
            coalesce(count, lit(0)).alias("actual"),
            F.round(get(lit(seasonality.tolist()), t % 7) * trend, 6).alias("forecast"),
        )
    )


def _compute_day_weights(
    day_offsets: np.ndarray, traffic: np.ndarray, half_life_days: float
) -> np.ndarray:
    """Return time-decay weights, heavily penalising days far below purchase-weighted mean traffic."""
    if not len(day_offsets):
        return np.zeros(0)
    traffic_ratio = traffic / (
        _LOW_TRAFFIC_RATIO * np.average(traffic, weights=traffic)
    )
    log_weights = day_offsets / half_life_days + 4 * np.log2(
        np.minimum(traffic_ratio, 1)
    )
    return np.exp2(log_weights - log_weights.max())


def _estimate_weekly_seasonality(
    day_offsets: np.ndarray, traffic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each weekday's mean traffic relative to the overall mean, near 1 if data is sparse."""
    overall_mean = np.average(traffic, weights=weights) if len(day_offsets) else 1.0
    weekday_sums = np.bincount(
        day_offsets % 7, weights * traffic / overall_mean, minlength=7
    )
    return (weekday_sums + 0.01) / (
        np.bincount(day_offsets % 7, weights, minlength=7) + 0.01
    )
