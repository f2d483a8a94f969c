"""Nowcast the final line counts of recent days, accounting for late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    lag,
    lit,
    product,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillstream.analytics.quality import arrival_delay_distribution
from tillstream.scratch import checkpoint


def nowcast_recent_days(event_lines: DataFrame, as_of_date: date) -> DataFrame:
    """Estimate each incomplete day's final line count from the lines ``arrived`` by ``as_of_date``.

    Every day since the feed started contributes arrival delays up to its age. These give the
    expected completeness at each age, ``usual_share``; a day is incomplete while that is below 1.
    ``estimate`` is null where the share is 0. ``settled`` counts all input lines for the day, for
    backtesting; no other column depends on lines that arrive after ``as_of_date``.
    """
    age, delay = col("age"), col("days_late")
    counts = checkpoint(arrival_delay_distribution(event_lines))
    counts = counts.withColumn("age", datediff(lit(as_of_date), "event_day"))
    daily_counts = counts.groupBy("event_day", age).agg(
        F.sum(when(delay <= age, col("line_count"))).alias("arrived"),
        F.sum("line_count").alias("settled"),
    )
    # Exclude days before the feed started: they have only late lines and would bias the curve.
    feed_age = counts.agg(F.max(age - delay)).scalar()
    completeness = _estimate_completeness_by_age(
        counts.where((delay <= age) & age.between(0, feed_age))
    )
    estimate = try_divide("arrived", "usual_share").alias("estimate")
    return (
        daily_counts.where((age >= 0) & (col("arrived") > 0))
        .join(completeness, "age")
        .select("event_day", "arrived", "usual_share", estimate, "settled")
    )


def _estimate_completeness_by_age(observed: DataFrame) -> DataFrame:
    """Return the chain-ladder completeness estimate for each age below the maximum delay.

    Among days old enough to observe a delay, its factor is the fraction of cumulative arrivals that
    came earlier. Completeness at an age is the product of the factors for all longer delays.
    """
    line_count = col("line_count")
    age = col("age")
    # A line counts towards the running total from its arrival delay through its day's current age.
    deltas = observed.select(
        col("days_late").alias("age"), line_count, line_count.alias("change")
    ).union(observed.select(age + 1, lit(0), -line_count))
    deltas_by_age = deltas.groupBy(age).agg(
        F.sum(line_count).alias("new"), F.sum("change").alias("change")
    )
    # These unpartitioned windows hold at most one row per day of feed history.
    age_window = Window.orderBy(age)
    forward_window = age_window.rowsBetween(0, Window.unboundedFollowing)
    earlier_fraction = 1 - try_divide("new", F.sum("change").over(age_window))
    completeness = when(
        F.min("earlier").over(forward_window) > 0,
        product("earlier").over(forward_window),
    )
    return (
        deltas_by_age.withColumn("earlier", earlier_fraction)
        .where((col("new") > 0) & (age > 0))
        .select(
            sequence(lag(age, 1, 0).over(age_window), age - 1).alias("ages"),
            F.round(zeroifnull(completeness), 9).alias("usual_share"),
        )
        .select(explode("ages").alias("age"), "usual_share")
    )
