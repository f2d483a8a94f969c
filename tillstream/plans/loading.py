"""Jobs that load and maintain warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_date,
    octet_length,
)

from tillstream import schemas
from tillstream.analytics import blocks, sales
from tillstream.concurrency import run_concurrently
from tillstream.jobs import load, maintain, refresh, retention
from tillstream.plans import restore, terms
from tillstream.schemas import DAY_COLUMNS
from tillstream.scratch import checkpoint, new_scratch_path
from tillstream.sinks import text
from tillstream.sinks.tables import Batch, Warehouse
from tillstream.sources.archive import (
    read_day_lines,
    read_table,
    read_tables,
    stream_table,
)
from tillstream.sources.landed import read_keyed_days
from tillstream.sources.release import parse_archived

FIRST_LIVE_DAY = date(2019, 4, 4)

# A row group is read by one task, so a few large files would leave most of the cluster idle.
_LINES_PER_INBOX_FILE = 100_000


def load_purchases_table(spark: SparkSession, archive: str) -> DataFrame:
    """Load the landed files into a new typed table, partitioned by their directory date."""
    warehouse = Warehouse.scratch(spark)
    table = load.purchases_table(warehouse)
    load.load_days(table, restore.bare_days(warehouse, archive))
    return table.read()


LOAD_PURCHASES_TABLE_SQL = f"SELECT {terms.PURCHASE_SELECT_LIST}, year, month, day FROM {terms.LANDED_PURCHASES}"


def load_networks_table(spark: SparkSession, archive: str) -> DataFrame:
    """Overwrite the networks table with the next geolocation release."""
    warehouse = Warehouse.scratch(spark)
    warehouse.store("networks", read_table(spark, archive, "networks"))
    files = restore.release(warehouse, archive, "network_lines")
    return load.overwrite_from_release(warehouse, "networks", files, schemas.NETWORKS)


LOAD_NETWORKS_TABLE_SQL = f"FROM {terms.NEW_NETWORKS}"


def load_countries_table(spark: SparkSession, archive: str) -> DataFrame:
    """Overwrite the countries table with the next geolocation release."""
    warehouse = Warehouse.scratch(spark)
    warehouse.store("countries", read_table(spark, archive, "countries"))
    files = restore.release(warehouse, archive, "country_lines")
    return load.overwrite_from_release(warehouse, "countries", files, schemas.COUNTRIES)


LOAD_COUNTRIES_TABLE_SQL = f"FROM {terms.NEW_COUNTRIES}"


def append_landed_days(spark: SparkSession, archive: str) -> DataFrame:
    """Append each landed file to purchases once and return daily row counts before and after."""
    warehouse = Warehouse.scratch(spark)
    table, landing_root = run_concurrently(
        spark,
        lambda: restore.restore_purchases_table(warehouse, archive),
        lambda: restore.bare_days(warehouse, archive),
    )
    before = checkpoint(table.read().groupBy(*DAY_COLUMNS).count())
    load.append_new_files(warehouse, landing_root)

    after = sales.aggregate_totals(table.read(), *DAY_COLUMNS)
    rows_before = coalesce("count", lit(0))
    return after.join(before, list(DAY_COLUMNS), "left").select(
        *DAY_COLUMNS,
        rows_before.alias("rows_before"),
        (col("purchases") - rows_before).alias("rows_added"),
        col("purchases").alias("rows_after"),
        sales.amount_spent(),
    )


APPEND_LANDED_DAYS_SQL = f"""
SELECT year, month, day, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added, count(*) AS rows_after,
       {terms.SPENDING} AS total_spending
FROM (SELECT year, month, day, price, false AS added FROM purchases
      UNION ALL SELECT year, month, day, price, true FROM {terms.LANDED_PURCHASES})
GROUP BY year, month, day"""


def merge_landed_purchases(spark: SparkSession, archive: str) -> DataFrame:
    """Merge redelivered lines into the purchases table, inserting only missing rows."""
    warehouse = Warehouse.scratch(spark)
    table = restore.restore_purchases_table(warehouse, archive)
    quarantine = warehouse.table("undated_day_lines", schemas.DAY_LINES)
    load.merge_missing(
        table, quarantine, read_day_lines(spark, archive), Batch(archive, 0)
    )
    return table.read()


MERGE_LANDED_PURCHASES_SQL = f"""
FROM purchases UNION ALL
SELECT {terms.PURCHASE_SELECT_LIST}, {terms.DAY_PARTITION_SELECT_LIST}
FROM (SELECT {terms.PURCHASE_SELECT_LIST}, min(folder_date) AS folder_date
      FROM (SELECT {terms.PURCHASE_SELECT_LIST}, folder_date FROM {terms.LANDED_PURCHASES}
            UNION ALL SELECT {terms.PURCHASE_SELECT_LIST}, NULL FROM purchases)
      WHERE purchase_date IS NOT NULL GROUP BY ALL HAVING count(folder_date) = count(*))"""


def repair_misfiled_purchases(spark: SparkSession, archive: str) -> DataFrame:
    """Move purchases that were loaded into the wrong day partition and return the table."""
    table = restore.restore_purchases_table(Warehouse.scratch(spark), archive)
    maintain.repair_day_partitions(table)
    return table.read()


REPAIR_MISFILED_PURCHASES_SQL = f"""
SELECT {terms.PURCHASE_SELECT_LIST}, coalesce(year(purchase_date), year)::INT AS year,
       coalesce(month(purchase_date), month)::INT AS month,
       coalesce(day(purchase_date), day)::INT AS day
FROM purchases"""


def upsert_daily_totals(
    spark: SparkSession, archive: str, num_batches: int = 3
) -> DataFrame:
    """Initialize daily category totals from purchases, then upsert event lines in batches."""
    purchases, event_lines = read_tables(spark, archive, "purchases", "event_lines")
    table = maintain.initialize_daily_totals(Warehouse.scratch(spark), purchases)
    for batch_id, batch_lines in enumerate(
        maintain.batch_by_arrival_time(event_lines, num_batches)
    ):
        maintain.merge_late_lines(table, batch_lines, Batch("event_lines", batch_id))
    return maintain.read_daily_totals(table)


UPSERT_DAILY_TOTALS_SQL = f"""
SELECT purchase_date::DATE AS purchase_day, product_category, count(*) AS purchases,
       count(*) FILTER (late) AS late_purchases, {terms.SPENDING} AS total_spending
FROM (SELECT {terms.PURCHASE_SELECT_LIST}, false AS late FROM purchases WHERE purchase_date IS NOT NULL
      UNION ALL SELECT {terms.PURCHASE_SELECT_LIST}, true FROM {terms.DATED_EVENTS})
GROUP BY ALL"""


def compact_day_folders(spark: SparkSession, archive: str) -> DataFrame:
    """Compact each day's small files and return daily file counts before and after."""
    lines = read_table(spark, archive, "landed_lines")
    day_folders = text.write_original_files(lines, new_scratch_path(spark))
    day_folders.compact()

    before = lines.groupBy("folder_date").agg(
        count_distinct("file_id").alias("files_before")
    )
    after = (
        read_keyed_days(spark, day_folders.root)
        .groupBy(make_date(*DAY_COLUMNS).alias("folder_date"))
        .agg(
            count_distinct("_metadata.file_name").alias("files_after"),
            count("*").alias("line_count"),
            F.sum(octet_length("line")).alias("line_bytes"),
        )
    )
    return before.join(after, "folder_date", "full")


def merge_geodata_release(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the next release into the blocks table and return the inserts, updates and deletes."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.store(
        "blocks", blocks.deduplicate_blocks(read_table(spark, archive, "networks"))
    )
    release = parse_archived(
        read_table(spark, archive, "network_lines"), schemas.NETWORKS
    )
    return maintain.apply_release(table, release, warehouse, number=1)


_DEDUPLICATED_BLOCKS = f"""
SELECT canonical AS network, first(({", ".join(blocks.ATTRIBUTES)})
    ORDER BY {", ".join(f"{name} NULLS LAST" for name in blocks.ATTRIBUTES)}) AS row"""

MERGE_GEODATA_RELEASE_SQL = f"""
SELECT network,
       CASE WHEN a.network IS NULL THEN 'inserted' WHEN b.network IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       a.row[1] AS old_geoname_id, b.row[1] AS new_geoname_id
FROM ({_DEDUPLICATED_BLOCKS} FROM {terms.blocks()} GROUP BY canonical) a
FULL JOIN ({_DEDUPLICATED_BLOCKS} FROM {terms.blocks(terms.NEW_NETWORKS)} GROUP BY canonical) b USING (network)
WHERE a.row IS DISTINCT FROM b.row"""


def refresh_warehouse(
    spark: SparkSession, archive: str, num_refreshes: int = 2
) -> DataFrame:
    """Incrementally load landed files and the event stream, and return the purchases table."""
    warehouse = Warehouse.scratch(spark)
    _, landing_root = run_concurrently(
        spark,
        lambda: restore.restore_purchases_table(warehouse, archive),
        lambda: restore.bare_days(warehouse, archive),
    )
    event_lines, *geodata = read_tables(
        spark, archive, "event_lines", "networks", "countries"
    )
    inbox = warehouse.path("inbox")
    for batch_lines in list(
        maintain.batch_by_arrival_time(event_lines, num_refreshes)
    ) or [event_lines]:
        writer = batch_lines.write.option("maxRecordsPerFile", _LINES_PER_INBOX_FILE)
        writer.parquet(f"{inbox}/event_lines.parquet", mode="append")
        event_stream = stream_table(spark, inbox, "event_lines")
        refresh.refresh_warehouse(event_stream, [landing_root], *geodata, warehouse)
    return load.purchases_table(warehouse).read()


REFRESH_WAREHOUSE_SQL = f"""
SELECT {terms.PURCHASE_SELECT_LIST}, coalesce(year(purchase_date), year)::INT AS year,
       coalesce(month(purchase_date), month)::INT AS month,
       coalesce(day(purchase_date), day)::INT AS day
FROM (FROM purchases
      UNION ALL SELECT {terms.PURCHASE_SELECT_LIST}, year, month, day FROM {terms.LANDED_PURCHASES}
      UNION ALL SELECT {terms.PURCHASE_SELECT_LIST}, {terms.DAY_PARTITION_SELECT_LIST} FROM {terms.LANDING_EVENTS})"""


def retire_old_days(
    spark: SparkSession, archive: str, cutoff: date = FIRST_LIVE_DAY
) -> DataFrame:
    """Archive partitions before ``cutoff`` and return all-time totals without rescanning them."""
    warehouse = Warehouse.scratch(spark)
    restore.restore_purchases_table(warehouse, archive)
    retention.archive_partitions(warehouse, cutoff)
    return retention.all_time_totals(warehouse).select(
        sales.CATEGORY,
        sales.PRODUCT,
        col("retired").alias("retired_purchases"),
        (col("purchases") - col("retired")).alias("live_purchases"),
        sales.amount_spent(),
    )


RETIRE_OLD_DAYS_SQL = f"""
SELECT product_category, product_name, count(*) FILTER (retired) AS retired_purchases,
       count(*) FILTER (NOT retired) AS live_purchases, {terms.SPENDING} AS total_spending
FROM (SELECT *, [year, month, day] < {list(FIRST_LIVE_DAY.timetuple()[:3])} AS retired
      FROM purchases)
GROUP BY 1, 2"""
