"""Sales trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    floor,
    hour,
    lit,
    row_number,
    sequence,
    to_date,
    unix_date,
    weekday,
)

from tillstream.analytics.sales import CATEGORY, amount_spent, aggregate_totals


def filter_dated_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.where(col("purchase_date").isNotNull())


def daily_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate totals by category and ``purchase_day``, the date part of ``purchase_date``."""
    return aggregate_totals(
        filter_dated_purchases(purchases),
        to_date("purchase_date").alias("purchase_day"),
        CATEGORY,
    )


def hourly_profile(purchases: DataFrame) -> DataFrame:
    """Return purchase counts and spending for all 168 hours of the week; weekday 1 is Monday."""
    hour_of_week = weekday("purchase_date") * 24 + hour("purchase_date")
    hourly_totals = aggregate_totals(
        filter_dated_purchases(purchases), hour_of_week.alias("id")
    )
    hours = purchases.sparkSession.range(7 * 24, numPartitions=1)
    return hours.join(hourly_totals, "id", "left").select(
        (floor(col("id") / 24) + 1).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("hour_of_day"),
        coalesce("purchases", lit(0)).alias("purchases"),
        amount_spent(),
    )


def rolling_top_categories(purchases: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top categories over a trailing seven-day window for each day with purchases.

    Purchases are aggregated first, so only daily counts are exploded into their seven windows.
    """
    day = col("purchase_day")
    window_end = col("window_end")
    rolling_totals = (
        daily_totals(purchases)
        .withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add(day, "days_later").alias("window_end"), CATEGORY)
        .agg(F.sum("purchases").alias("purchases"), F.max(day).alias("last_sale"))
    )
    week_window = Window.partitionBy(window_end)
    ranked = rolling_totals.withColumns(
        {
            "place": row_number().over(
                week_window.orderBy(desc("purchases"), asc(CATEGORY))
            ),
            "ends_on_a_sale": F.max("last_sale").over(week_window) == window_end,
        }
    )
    prior_week_window = (
        Window.partitionBy(CATEGORY).orderBy(unix_date(window_end)).rangeBetween(-7, -7)
    )
    return (
        ranked.withColumn("place_week_before", F.max("place").over(prior_week_window))
        .where(col("ends_on_a_sale") & (col("place") <= limit))
        .select(window_end, CATEGORY, "purchases", "place", "place_week_before")
    )
