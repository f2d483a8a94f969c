"""Data quality and completeness checks for each pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import quality
from tillstream.operators.parsing import parse_purchases
from tillstream.plans import terms
from tillstream.sources.archive import read_day_lines, read_table


def dedupe_purchases(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate purchases and count the occurrences of each."""
    return quality.deduplicate(read_table(spark, archive, "purchases"))


DEDUPE_PURCHASES_SQL = f"""
SELECT *, count(*) OVER same AS copies FROM purchases
WINDOW same AS (PARTITION BY {terms.PURCHASE_SELECT_LIST})
QUALIFY row_number() OVER (same ORDER BY year, month, day) = 1"""


def purchase_quality_by_day(spark: SparkSession, archive: str) -> DataFrame:
    """Profile each day's purchases for missing or invalid values, wrong partitions and duplicates."""
    return quality.profile_days(read_table(spark, archive, "purchases"))


PURCHASE_QUALITY_BY_DAY_SQL = f"""
SELECT year, month, day, count(*) AS purchases,
       count(*) FILTER (coalesce(product_name, '') = '') AS no_product,
       count(*) FILTER (coalesce(product_category, '') = '') AS no_category,
       count(*) FILTER (price IS NULL OR isnan(price) OR price < 0 OR price > 300) AS bad_price,
       count(*) FILTER (purchase_date IS NULL) AS no_date,
       count(*) FILTER (year(purchase_date) <> year OR month(purchase_date) <> month
                        OR day(purchase_date) <> day) AS misfiled,
       count(*) FILTER (address IS NULL) AS bad_address,
       count(*) - count(DISTINCT ({terms.PURCHASE_SELECT_LIST})) AS repeats
FROM {terms.with_numeric_ip()} GROUP BY year, month, day"""


def product_category_conflicts(spark: SparkSession, archive: str) -> DataFrame:
    """Find products that are sold under more than one category."""
    return quality.find_category_conflicts(read_table(spark, archive, "purchases"))


PRODUCT_CATEGORY_CONFLICTS_SQL = """
SELECT product_name, count(*) AS categories,
       first(product_category ORDER BY n DESC, product_category) AS main_category,
       sum(n)::BIGINT AS purchases, (sum(n) - max(n))::BIGINT AS stray_purchases
FROM (SELECT product_name, product_category, count(*) AS n FROM purchases
      WHERE product_name <> '' AND product_category <> '' GROUP BY ALL)
GROUP BY product_name HAVING count(*) > 1"""


def reconcile_landed_with_table(spark: SparkSession, archive: str) -> DataFrame:
    """Count matched and unmatched rows per day between the landed lines and the purchases table."""
    landed = parse_purchases(read_day_lines(spark, archive))
    return quality.reconcile(landed, read_table(spark, archive, "purchases"))


RECONCILE_LANDED_WITH_TABLE_SQL = f"""
WITH landed AS (SELECT {terms.PURCHASE_SELECT_LIST}, year, month, day FROM {terms.LANDED_PURCHASES})
SELECT year, month, day, count(*) FILTER (side = 'both') AS matched,
       count(*) FILTER (side = 'landed') AS only_landed,
       count(*) FILTER (side = 'table') AS only_table
FROM (SELECT *, 'both' AS side FROM (FROM landed INTERSECT ALL FROM purchases)
      UNION ALL SELECT *, 'landed' FROM (FROM landed EXCEPT ALL FROM purchases)
      UNION ALL SELECT *, 'table' FROM (FROM purchases EXCEPT ALL FROM landed))
GROUP BY year, month, day"""


def find_repeated_files(spark: SparkSession, archive: str) -> DataFrame:
    """Map each landed file to its first identical copy to detect duplicates before loading."""
    return quality.find_duplicate_files(read_table(spark, archive, "landed_lines"))


FIND_REPEATED_FILES_SQL = """
SELECT folder_date, file_id, len(content) AS line_count,
       min(file_id) OVER same AS first_file_id, count(*) OVER same AS copies
FROM (SELECT folder_date, file_id, list(line ORDER BY line_no) AS content
      FROM landed_lines GROUP BY ALL)
WINDOW same AS (PARTITION BY folder_date, content)"""


def arrival_lateness(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each day's arrival delay distribution to show when it is complete enough to report."""
    return quality.arrival_delay_distribution(read_table(spark, archive, "event_lines"))


ARRIVAL_LATENESS_SQL = f"""
SELECT event_day, (received_at::DATE - event_day)::INT AS days_late, count(*) AS line_count,
       sum(count(*)) OVER (PARTITION BY event_day ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY event_day) AS share_arrived
FROM (SELECT received_at, {terms.EVENT_TIME}::DATE AS event_day FROM event_lines)
WHERE event_day IS NOT NULL GROUP BY event_day, days_late"""
