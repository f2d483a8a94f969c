"""Model predictions. Each model holds out part of the data for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.models import (
    arrivals,
    categories,
    demand,
    recommend,
    segments,
    suspicion,
)
from tillstream.plans.quality import ARRIVAL_LATENESS_SQL
from tillstream.sources.archive import read_table, read_tables

FIRST_UNSEEN_DAY = date(2019, 4, 8)


def forecast_category_demand(
    spark: SparkSession, archive: str, first_day: date = FIRST_UNSEEN_DAY
) -> DataFrame:
    """Return forecast and actual purchases per category for the week starting on ``first_day``."""
    return demand.forecast_categories(
        read_table(spark, archive, "purchases"), first_day
    )


def estimate_open_days(
    spark: SparkSession, archive: str, today: date = FIRST_UNSEEN_DAY
) -> DataFrame:
    """Estimate each recent day's final line count from the lines received so far."""
    return arrivals.nowcast_recent_days(
        read_table(spark, archive, "event_lines"), today
    )


ESTIMATE_OPEN_DAYS_SQL = f"""
WITH counts AS (
    SELECT *, DATE '{FIRST_UNSEEN_DAY}' - event_day AS age FROM ({ARRIVAL_LATENESS_SQL})),
seen AS (
    FROM counts WHERE days_late <= age AND age >= 0
    AND event_day >= (SELECT min(event_day + days_late) FROM counts)),
steps AS (
    SELECT step, 1 - sum(line_count) FILTER (days_late = step) / sum(line_count) AS earlier
    FROM (SELECT DISTINCT days_late AS step FROM seen) JOIN seen ON step BETWEEN days_late AND age
    GROUP BY step),
days AS (
    SELECT event_day, age, (sum(line_count) FILTER (days_late <= age))::BIGINT AS arrived,
           sum(line_count)::BIGINT AS settled
    FROM counts WHERE age >= 0 GROUP BY ALL HAVING arrived > 0)
SELECT event_day, arrived, round(product(earlier), 9) AS usual_share,
       arrived / nullif(usual_share, 0) AS estimate, settled
FROM days JOIN steps ON step > age GROUP BY event_day, arrived, settled"""


def segment_addresses(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster buyer IP addresses into eight segments by category mix."""
    return segments.segment_addresses(read_table(spark, archive, "purchases"))


def recommend_products(
    spark: SparkSession, archive: str, first_day: date = FIRST_UNSEEN_DAY
) -> DataFrame:
    """Recommend five new products per IP address, training on purchases before ``first_day``."""
    in_training_period = col("purchase_date") < lit(first_day).cast("timestamp_ntz")
    return recommend.recommend_products(
        read_table(spark, archive, "purchases").where(in_training_period)
    )


def predict_missing_category(spark: SparkSession, archive: str) -> DataFrame:
    """Predict a category for each uncategorized product from its name."""
    return categories.predict_categories(read_table(spark, archive, "purchases"))


def score_proxy_addresses(spark: SparkSession, archive: str) -> DataFrame:
    """Score how closely each IP address's purchases resemble those of known anonymous proxies."""
    return suspicion.score_proxies(
        *read_tables(spark, archive, "purchases", "networks")
    )


def score_unusual_addresses(spark: SparkSession, archive: str) -> DataFrame:
    """Rank IP addresses by anomaly score, based on purchase rate, hours, prices and categories."""
    return suspicion.score_anomalies(read_table(spark, archive, "purchases"))


def score_partner_addresses(spark: SparkSession, archive: str) -> DataFrame:
    """Rank the partner shop's IP addresses by anomaly score and attach their fraud complaints."""
    purchases, complaints = read_tables(
        spark, archive, "partner_purchases", "fraud_complaints"
    )
    return suspicion.with_complaints(suspicion.score_anomalies(purchases), complaints)


def fraud_review_yield(spark: SparkSession, archive: str) -> DataFrame:
    """Count the IP addresses with complaints found at each review depth of the partner ranking."""
    return suspicion.compute_review_yield(score_partner_addresses(spark, archive))
