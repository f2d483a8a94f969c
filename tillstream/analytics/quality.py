"""Data quality checks for the feed, the landed files and the loaded table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    md5,
    shiftright,
    struct,
    to_date,
    unhex,
    when,
    xxhash64,
)

from tillstream.analytics.sales import CATEGORY, PRODUCT
from tillstream.functions import ipv4, times, wire
from tillstream.operators.lookup import Lookup
from tillstream.operators.parsing import with_event_time
from tillstream.operators.running import with_running_totals
from tillstream.schemas import DAY_COLUMNS, PURCHASE_COLUMNS
from tillstream.scratch import checkpoint

_FILE_KEY = ("folder_date", "file_id")


def is_in_wrong_partition() -> Column:
    """Check whether the day partition differs from the purchase date; null if the date is null."""
    expected_partition = times.day_columns(col("purchase_date"))
    wrong_year, wrong_month, wrong_day = (
        expected_partition[name] != col(name) for name in DAY_COLUMNS
    )
    return wrong_year | wrong_month | wrong_day


def deduplicate(purchases: DataFrame) -> DataFrame:
    """Deduplicate purchases, keeping the earliest day partition and counting the ``copies``."""
    # Pack the day into a number to get a hash aggregate; min() of a struct would sort every row.
    earliest_day = F.min(times.pack_day(*map(col, DAY_COLUMNS)))
    return (
        purchases.groupBy(*PURCHASE_COLUMNS)
        .agg(earliest_day.alias("earliest"), count("*").alias("copies"))
        .withColumns(times.unpack_day(col("earliest")))
        .select(*PURCHASE_COLUMNS, *DAY_COLUMNS, "copies")
    )


def profile_days(purchases: DataFrame) -> DataFrame:
    """Count missing and invalid values, mispartitioned rows and duplicates per day partition."""

    def violates(rule: Column) -> Column:
        return ~coalesce(rule, lit(False))

    violations = {
        "no_product": violates(col(PRODUCT) != ""),
        "no_category": violates(col(CATEGORY) != ""),
        "bad_price": violates(col("price").between(0, wire.MAX_PRICE)),
        "no_date": col("purchase_date").isNull(),
        "misfiled": is_in_wrong_partition(),
        "bad_address": violates(ipv4.is_valid_address(col("ip_address"))),
    }
    row_count = col("count")
    distinct_purchases = purchases.groupBy(*DAY_COLUMNS, *PURCHASE_COLUMNS).count()
    return distinct_purchases.groupBy(*DAY_COLUMNS).agg(
        F.sum(row_count).alias("purchases"),
        *(
            F.sum(when(condition, row_count).otherwise(0)).alias(name)
            for name, condition in violations.items()
        ),
        F.sum(row_count - 1).alias("repeats"),
    )


def reconcile(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Match equal landed and stored purchases one-to-one; count matched and unmatched per day."""
    match_keys = (*DAY_COLUMNS, *PURCHASE_COLUMNS)
    combined = landed.select(*match_keys, lit(True).alias("is_landed")).union(
        stored.select(*match_keys, lit(False))
    )
    counts = combined.groupBy(*match_keys).agg(
        count_if("is_landed").alias("landed"),
        count_if(~col("is_landed")).alias("stored"),
    )
    matched_count = least("landed", "stored")
    return counts.groupBy(*DAY_COLUMNS).agg(
        F.sum(matched_count).alias("matched"),
        F.sum(col("landed") - matched_count).alias("only_landed"),
        F.sum(col("stored") - matched_count).alias("only_table"),
    )


def most_frequent_categories(purchases: DataFrame) -> DataFrame:
    """Find each named product's most frequent category (or null) and count purchases in others."""
    has_category = col(CATEGORY) != ""
    frequency = when(has_category, col("count"))
    sort_key = when(has_category, struct(-col("count"), CATEGORY))
    counts = purchases.where(col(PRODUCT) != "").groupBy(PRODUCT, CATEGORY).count()
    return counts.groupBy(PRODUCT).agg(
        count(frequency).alias("categories"),
        F.min(sort_key)[CATEGORY].alias("main_category"),
        F.sum(frequency).alias("purchases"),
        (F.sum(frequency) - F.max(frequency)).alias("stray_purchases"),
    )


def find_category_conflicts(purchases: DataFrame) -> DataFrame:
    """Find products that are sold under more than one category."""
    return most_frequent_categories(purchases).where(col("categories") > 1)


def arrival_delay_distribution(event_lines: DataFrame) -> DataFrame:
    """Count each event day's lines by arrival delay in days, with the cumulative share received."""
    counts = (
        with_event_time(event_lines)
        .where(col("event_time").isNotNull())
        .withColumn("event_day", to_date("event_time"))
        .groupBy("event_day", datediff("received_at", "event_day").alias("days_late"))
        .agg(count("*").alias("line_count"))
    )
    day_window = Window.partitionBy("event_day")
    total_lines = F.sum("line_count")
    cumulative_lines = total_lines.over(day_window.orderBy("days_late"))
    return counts.withColumn(
        "share_arrived", cumulative_lines / total_lines.over(day_window)
    )


def find_duplicate_files(landed_lines: DataFrame) -> DataFrame:
    """Map each landed file to the first file in its folder with the same lines in the same order.

    Files are compared by line count and a 128-bit fingerprint: the XOR of per-line hashes of
    position and content. No task has to hold a whole file, and digests are shuffled instead of text.
    """
    digests = landed_lines.select(
        *_FILE_KEY, "line_no", unhex(md5("line")).alias("digest")
    )
    numbered = with_running_totals(
        digests,
        _FILE_KEY,
        [col("line_no")],
        {"position": lit(1)},
        shiftright("line_no", 12),
    )
    hashes = (bit_xor(xxhash64(lit(salt), "position", "digest")) for salt in range(2))
    fingerprints = checkpoint(
        numbered.groupBy(*_FILE_KEY).agg(
            count("*").alias("line_count"), struct(*hashes).alias("fingerprint")
        )
    )

    content_keys = ["folder_date", "line_count", "fingerprint"]
    duplicates = (
        fingerprints.groupBy(content_keys)
        .agg(F.min("file_id").alias("first_file_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    joined = Lookup(duplicates).join(fingerprints, content_keys, "left")
    return joined.select(
        *_FILE_KEY,
        "line_count",
        coalesce("first_file_id", "file_id").alias("first_file_id"),
        coalesce("copies", lit(1)).alias("copies"),
    )
