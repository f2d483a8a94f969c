"""Queries on buyer behaviour, purchase timing and prices."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import buyers, prices, trends
from tillstream.plans import terms
from tillstream.sources.archive import read_table


def address_profiles(spark: SparkSession, archive: str) -> DataFrame:
    """Return one summary row per buyer IP address."""
    return buyers.build_profiles(read_table(spark, archive, "purchases"))


ADDRESS_PROFILES_SQL = f"""
FROM (
    SELECT ip_address, count(*) AS purchases, {terms.SPENDING} AS total_spending,
           min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
           count(DISTINCT purchase_date::DATE) AS active_days,
           count(DISTINCT product_name) AS products
    FROM purchases WHERE {terms.IS_VALID_IP} GROUP BY ip_address)
LEFT JOIN (
    SELECT ip_address,
           first(product_category ORDER BY n DESC, product_category) AS favourite_category
    FROM (SELECT ip_address, product_category, count(*) AS n FROM purchases GROUP BY ALL)
    WHERE product_category IS NOT NULL GROUP BY ip_address) USING (ip_address)"""


def address_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize purchases by IP address with a 30-minute inactivity timeout."""
    return buyers.sessionize(read_table(spark, archive, "purchases"))


ADDRESS_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, purchase_date - lag(purchase_date) OVER history AS pause FROM {terms.DATED_PURCHASES_WITH_VALID_IP}
    WINDOW history AS (PARTITION BY ip_address ORDER BY purchase_date)),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER history AS session FROM pauses
    WINDOW history AS (PARTITION BY ip_address ORDER BY purchase_date))
SELECT ip_address, min(purchase_date) AS session_start, max(purchase_date) AS session_end,
       count(*) AS purchases, {terms.SPENDING} AS total_spending
FROM numbered GROUP BY ip_address, session"""


def address_bursts(spark: SparkSession, archive: str) -> DataFrame:
    """Find IP addresses with at least ten purchases within a minute, and their peak minute."""
    return buyers.detect_bursts(read_table(spark, archive, "purchases"))


ADDRESS_BURSTS_SQL = f"""
SELECT ip_address, max(n) AS peak_purchases,
       first(purchase_date ORDER BY n DESC, purchase_date) AS peak_at, count(*) AS purchases
FROM (SELECT *, count(*) OVER (PARTITION BY ip_address ORDER BY epoch_us(purchase_date)
                               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS n
      FROM {terms.DATED_PURCHASES_WITH_VALID_IP})
GROUP BY ip_address HAVING max(n) >= 10"""


def weekly_address_retention(spark: SparkSession, archive: str) -> DataFrame:
    """Compute weekly cohort retention of buyer IP addresses."""
    return buyers.weekly_retention(read_table(spark, archive, "purchases"))


WEEKLY_ADDRESS_RETENTION_SQL = f"""
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT ip_address) AS addresses,
       addresses / first(addresses) OVER (PARTITION BY cohort_week ORDER BY week) AS retention
FROM (SELECT ip_address, date_trunc('week', purchase_date)::DATE AS week,
             min(week) OVER (PARTITION BY ip_address) AS cohort_week
      FROM {terms.DATED_PURCHASES_WITH_VALID_IP})
GROUP BY cohort_week, week"""


def hourly_purchase_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate purchase counts and spending by weekday and hour of day."""
    return trends.hourly_profile(read_table(spark, archive, "purchases"))


HOURLY_PURCHASE_PROFILE_SQL = f"""
SELECT weekday, hour_of_day, count(purchase_date) AS purchases, {terms.SPENDING} AS total_spending
FROM (SELECT (n // 24 + 1)::INT AS weekday, (n % 24)::INT AS hour_of_day FROM range(168) hours(n))
LEFT JOIN purchases ON weekday = isodow(purchase_date) AND hour_of_day = hour(purchase_date)
GROUP BY ALL"""


def category_price_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute exact price quantiles for each category."""
    return prices.category_quantiles(read_table(spark, archive, "purchases"))


CATEGORY_PRICE_QUANTILES_SQL = """
SELECT product_category, n AS prices, sorted[1] AS min_price,
       sorted[(n * 25 + 99) // 100] AS p25, sorted[(n * 50 + 99) // 100] AS p50,
       sorted[(n * 75 + 99) // 100] AS p75, sorted[(n * 99 + 99) // 100] AS p99,
       sorted[n] AS max_price
FROM (SELECT product_category, count(*) AS n, list(price ORDER BY price) AS sorted
      FROM purchases WHERE isfinite(price) GROUP BY product_category)"""


def price_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Find purchases whose price is an outlier for the product, by median absolute deviation."""
    return prices.find_outliers(read_table(spark, archive, "purchases"))


PRICE_OUTLIERS_SQL = f"""
WITH priced AS (SELECT *, {terms.EXACT_PRICE} AS paid FROM purchases WHERE paid IS NOT NULL),
medians AS (
    SELECT product_name, list(paid ORDER BY paid)[(count(*) + 1) // 2] AS usual
    FROM priced GROUP BY product_name HAVING count(*) >= 5),
centred AS (SELECT *, abs(paid - usual) AS distance FROM priced JOIN medians USING (product_name)),
spreads AS (
    SELECT product_name, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS spread
    FROM centred GROUP BY product_name)
SELECT product_name, price, purchase_date, ip_address, usual{terms.AS_DOUBLE} AS median_price,
       spread{terms.AS_DOUBLE} AS median_deviation
FROM centred JOIN spreads USING (product_name) WHERE distance > 10 * spread"""
