"""Individual steps of the file, streaming and database jobs, for smoke testing a new cluster."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from tillstream import schemas
from tillstream.analytics import sales
from tillstream.functions import times, wire
from tillstream.jobs import load, publish
from tillstream.operators.parsing import parse_purchases, with_event_time
from tillstream.plans import products, report_steps, restore, terms
from tillstream.plans.publishing import REPORT_WEEK
from tillstream.schemas import DAY_COLUMNS, PURCHASE_COLUMNS, PURCHASES
from tillstream.scratch import checkpoint
from tillstream.sinks.database import Database
from tillstream.sinks.tables import CSV, Warehouse
from tillstream.sources import landed, release
from tillstream.sources.archive import read_table, stream_table
from tillstream.streaming import control, ingest

DELIVERY_DAY = date(2019, 4, 18)


def landed_purchases(spark: SparkSession, archive: str) -> DataFrame:
    """Read all landed text files using the declared schema."""
    root = restore.keyed_days(Warehouse.scratch(spark), archive)
    return parse_purchases(landed.read_keyed_days(spark, root)).select(PURCHASES.names)


LANDED_PURCHASES_SQL = f"SELECT {terms.PURCHASE_SELECT_LIST}, year, month, day FROM {terms.LANDED_PURCHASES}"


def landed_days(
    spark: SparkSession, archive: str, date_range: tuple[date, date] = REPORT_WEEK
) -> DataFrame:
    """Read purchases from the partitions in ``date_range`` (inclusive), scanning no others."""
    path_glob = landed.days_glob(
        restore.keyed_days(Warehouse.scratch(spark), archive), *date_range
    )
    return parse_purchases(landed.read_keyed_days(spark, path_glob)).select(
        PURCHASES.names
    )


LANDED_DAYS_SQL = f"""
{LANDED_PURCHASES_SQL} WHERE folder_date BETWEEN '{REPORT_WEEK[0]}' AND '{REPORT_WEEK[1]}'"""


def registered_purchases(spark: SparkSession, archive: str) -> DataFrame:
    """Register an external table over the landing directories and read it."""
    warehouse = Warehouse.scratch(spark)
    return load.register_landing_table(
        warehouse, restore.keyed_days(warehouse, archive)
    )


REGISTERED_PURCHASES_SQL = LANDED_PURCHASES_SQL


def booked_delivery(
    spark: SparkSession, archive: str, day: date = DELIVERY_DAY
) -> DataFrame:
    """Load all landed files as a single batch into the partition for ``day``."""
    warehouse = Warehouse.scratch(spark)
    load.load_into_day(warehouse, restore.keyed_days(warehouse, archive), day)
    return load.purchases_table(warehouse).read()


BOOKED_DELIVERY_SQL = f"""
SELECT {terms.PURCHASE_SELECT_LIST}, {DELIVERY_DAY.year} AS year, {DELIVERY_DAY.month} AS month,
       {DELIVERY_DAY.day} AS day
FROM {terms.LANDED_PURCHASES}"""


def released_networks(spark: SparkSession, archive: str) -> DataFrame:
    """Read the next release's network blocks file using the declared schema."""
    files = restore.release(Warehouse.scratch(spark), archive, "network_lines")
    return release.read_release(spark, files, schemas.NETWORKS)


RELEASED_NETWORKS_SQL = f"FROM {terms.NEW_NETWORKS}"


def inferred_networks(spark: SparkSession, archive: str) -> DataFrame:
    """Read the next release's network blocks file using its header and schema inference."""
    files = restore.release(Warehouse.scratch(spark), archive, "network_lines")
    return release.read_inferred(spark, files)


def unquoted_country_names(spark: SparkSession, archive: str) -> DataFrame:
    """Return the sixth field of each location line, both raw and with outer quotes stripped."""
    raw_name = wire.get_field(wire.split_fields(col("line")), 5)
    return release.data_lines(read_table(spark, archive, "country_lines")).select(
        "line_id",
        raw_name.alias("written"),
        wire.strip_quotes(raw_name).alias("unquoted"),
    )


UNQUOTED_COUNTRY_NAMES_SQL = """
SELECT line_id, nullif(split_part(line, ',', 6), '') AS written,
       regexp_replace(regexp_replace(written, '^"', ''), '"$', '') AS unquoted
FROM country_lines ORDER BY line_id OFFSET 1"""


def line_fields(spark: SparkSession, archive: str) -> DataFrame:
    """Return each raw line's field count and its first five fields as strings, before casting."""
    fields = wire.split_fields(col("line"))
    raw_cols = (
        wire.get_field(fields, i).alias(name) for i, name in enumerate(PURCHASE_COLUMNS)
    )
    lines = read_table(spark, archive, "event_lines")
    return lines.select("line_id", size(fields).alias("fields"), *raw_cols)


LINE_FIELDS_SQL = f"""
SELECT line_id, len(f)::INT AS fields, product_name, nullif(f[2], '') AS price,
       nullif(f[3], '') AS purchase_date, product_category, ip_address
FROM {terms.parse_purchase_lines("event_lines")}"""


def purchase_folders(spark: SparkSession, archive: str) -> DataFrame:
    """Return each purchase's timestamp with its zero-padded date partition values."""
    dates_df = read_table(spark, archive, "purchases").select("purchase_date")
    return dates_df.withColumns(times.padded_day_columns(col("purchase_date")))


PURCHASE_FOLDERS_SQL = """
SELECT purchase_date, strftime(purchase_date, '%Y') AS year, strftime(purchase_date, '%m') AS month,
       strftime(purchase_date, '%d') AS day
FROM purchases"""


def _write_stream_and_read_back(stream_df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(stream_df.sparkSession)
    table = warehouse.table("lines", stream_df.schema)
    control.await_termination(
        control.append_each_batch(stream_df, table, warehouse.checkpoint("lines"))
    )
    return table.read()


def streamed_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the event lines into a table with exactly-once semantics and read them back."""
    return _write_stream_and_read_back(stream_table(spark, archive, "event_lines"))


STREAMED_LINES_SQL = "FROM event_lines"


def streamed_event_times(spark: SparkSession, archive: str) -> DataFrame:
    """Add ``event_time`` to each event line in a streaming query."""
    return _write_stream_and_read_back(
        with_event_time(stream_table(spark, archive, "event_lines"))
    )


STREAMED_EVENT_TIMES_SQL = (
    f"SELECT *, {terms.EVENT_TIME} AS event_time FROM event_lines"
)


def landed_file_sizes(spark: SparkSession, archive: str) -> DataFrame:
    """Land the event stream and return each day's file count, line count and max lines per file."""
    warehouse = Warehouse.scratch(spark)
    stream_df = stream_table(spark, archive, "event_lines")
    control.await_termination(ingest.land_by_day(stream_df, warehouse, load=False))
    lines = landed.read_keyed_days(spark, warehouse.path(ingest.LANDED))
    line_counts_df = lines.groupBy(*DAY_COLUMNS, "_metadata.file_name").count()
    return line_counts_df.groupBy(*DAY_COLUMNS).agg(
        count("*").alias("files"),
        F.sum("count").alias("line_count"),
        F.max("count").alias("longest_file"),
    )


def stored_product_spending(spark: SparkSession, archive: str) -> DataFrame:
    """Write spending per product to a CSV table and read it back."""
    spending_df = report_steps.product_spending(spark, archive)
    warehouse = Warehouse.scratch(spark)
    return warehouse.store("product_spending", spending_df, file_format=CSV).read()


STORED_PRODUCT_SPENDING_SQL = report_steps.PRODUCT_SPENDING_SQL


def published_category_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Seed a database table with the top ten categories, then overwrite it with all counts."""
    database = Database.from_settings_or_embedded(spark)
    counts_df = checkpoint(report_steps.category_counts(spark, archive))
    with database.temporary_table(counts_df.schema) as target:
        database.append(target, sales.top_categories(counts_df))
        database.replace(target, counts_df)
        return checkpoint(database.read(target))


PUBLISHED_CATEGORY_COUNTS_SQL = report_steps.CATEGORY_COUNTS_SQL


def typed_category_report(spark: SparkSession, archive: str) -> DataFrame:
    """Write the category report to a database table with explicit column types and read it back."""
    database = Database.from_settings_or_embedded(spark)
    with database.temporary_table(publish.EXPORTED_SCHEMAS.categories) as target:
        database.append(target, products.top_categories(spark, archive))
        return checkpoint(database.read(target))


TYPED_CATEGORY_REPORT_SQL = f"""
SELECT product_category, purchases_by_category::INT AS purchases_by_category
FROM {terms.top_categories()}"""


def exported_product_report(spark: SparkSession, archive: str) -> DataFrame:
    """Export the product report by column position, which renames its rank and casts its count."""
    database = Database.from_settings_or_embedded(spark)
    report_df = products.third_product_dense(spark, archive)
    report_table = Warehouse.scratch(spark).store(
        "products", report_df, file_format=CSV
    )
    with database.temporary_table(publish.EXPORTED_SCHEMAS.products) as target:
        publish.export_text_table(report_table, database, target)
        return checkpoint(database.read(target))


EXPORTED_PRODUCT_REPORT_SQL = f"""
SELECT product_category, product, purchases_count::INT AS purchases_count, rank AS product_rank
FROM ({products.THIRD_PRODUCT_DENSE_SQL})"""
