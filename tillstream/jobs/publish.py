"""Jobs that publish reports to database tables, text tables or stdout."""

from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream import schemas
from tillstream.analytics import geolocation, sales
from tillstream.analytics.countries import all_match_totals, top_countries
from tillstream.analytics.sales import CATEGORY, PRODUCT
from tillstream.concurrency import run_concurrently
from tillstream.operators.parsing import parse_purchases
from tillstream.schemas import DOUBLE, INT, TEXT, columns
from tillstream.scratch import checkpoint
from tillstream.sinks.database import Database
from tillstream.sinks.tables import CSV, StoredTable, Warehouse
from tillstream.sources.landed import read_keyed_days
from tillstream.sources.release import read_release

T = TypeVar("T")


class Reports(NamedTuple, Generic[T]):
    """A container with one value for each of the three reports."""

    categories: T
    products: T
    countries: T


# Spark config keys for the batch job's input paths.
EVENTS_DIR_CONF = "spark.purchases.events.dir"
NETWORKS_FILE_CONF = "spark.networks.table"
COUNTRIES_FILE_CONF = "spark.countries.table"

# Report table names and schemas that downstream consumers depend on.
PUBLISHED_TABLES = Reports(
    "categories_top_from_spark",
    "top_products_for_each_category_from_spark",
    "top_countries_from_spark",
)
STORED_TABLES = Reports(
    "categories_top", "top_products_for_each_category", "top_countries_by_spending"
)
STORED_SCHEMAS = Reports(
    columns(product_category=TEXT, purchases_by_category=schemas.BIGINT),
    columns(product_category=TEXT, product=TEXT, purchases_count=TEXT, rank=INT),
    columns(country=TEXT, spending=DOUBLE),
)
EXPORTED_TABLES = Reports(
    "top_10_categories_by_purchases",
    "top_products_for_each_category",
    "top_countries_by_spending",
)
EXPORTED_SCHEMAS = Reports(
    columns(product_category=TEXT, purchases_by_category=INT),
    columns(product_category=TEXT, product=TEXT, purchases_count=INT, product_rank=INT),
    columns(country=TEXT, spending=DOUBLE),
)


class ReportInputs(NamedTuple):
    """Input paths: a root or glob of keyed day folders, and the two geolocation release files."""

    day_folders: str
    networks_file: str
    countries_file: str

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "ReportInputs":
        return cls(
            *(
                spark.conf.get(key)
                for key in (EVENTS_DIR_CONF, NETWORKS_FILE_CONF, COUNTRIES_FILE_CONF)
            )
        )


def publish_reports(
    spark: SparkSession,
    inputs: ReportInputs | None = None,
    database: Database | None = None,
) -> None:
    """Compute reports for the selected days and overwrite the three published database tables.

    Omitted arguments default to the session config. The text files are read once and aggregated
    into totals shared by all three reports, before any table is modified.
    """
    inputs = inputs or ReportInputs.from_settings(spark)
    database = database or Database.from_settings(spark)
    purchases = parse_purchases(read_keyed_days(spark, inputs.day_folders))
    country_index = geolocation.build_country_index(
        read_release(spark, inputs.networks_file, schemas.NETWORKS),
        read_release(spark, inputs.countries_file, schemas.COUNTRIES),
    )
    totals = checkpoint(
        geolocation.aggregate_with_index(
            purchases, country_index, "country", by=[CATEGORY, PRODUCT]
        )
    )
    reports = Reports(
        sales.top_categories(
            sales.roll_up(sales.zero_unnamed_totals(totals), CATEGORY)
        ),
        sales.products_by_count(sales.roll_up(totals, CATEGORY, PRODUCT), first=3),
        top_countries(
            sales.roll_up(totals.where(col("country").isNotNull()), "country")
        ),
    )
    database.replace_all(dict(zip(PUBLISHED_TABLES, reports)))


def print_spending_reports(
    spark: SparkSession, root: str
) -> tuple[DataFrame, DataFrame]:
    """Compute the top categories and third-ranked products by spending over all keyed day folders.

    Prints the product report and returns both.
    """
    purchases = parse_purchases(read_keyed_days(spark, root))
    totals = checkpoint(sales.aggregate_totals(purchases, CATEGORY, PRODUCT))
    products = sales.products_by_spending(totals, first=3)
    for row in products.toLocalIterator():
        print(row)
    return sales.top_categories_by_spending(sales.roll_up(totals, CATEGORY)), products


def get_report_tables(warehouse: Warehouse) -> Reports[StoredTable]:
    """Return the three warehouse report tables, which are stored as headerless CSV."""
    return Reports._make(
        warehouse.table(name, schema, file_format=CSV)
        for name, schema in zip(STORED_TABLES, STORED_SCHEMAS)
    )


def store_reports(
    purchases: DataFrame,
    networks: DataFrame,
    countries: DataFrame,
    warehouse: Warehouse,
) -> Reports[StoredTable]:
    """Compute the three warehouse reports and overwrite their tables."""
    tables = get_report_tables(warehouse)

    def write_sales_reports() -> None:
        counts = checkpoint(
            sales.aggregate_totals(purchases, CATEGORY, PRODUCT).drop("cents")
        )
        tables.categories.overwrite(
            sales.top_categories(sales.roll_up(counts, CATEGORY))
        )
        tables.products.overwrite(sales.products_at_dense_rank(counts))

    def write_country_report() -> None:
        country_totals = all_match_totals(purchases, networks, countries)
        tables.countries.overwrite(top_countries(country_totals, name="spending"))

    run_concurrently(warehouse.spark, write_sales_reports, write_country_report)
    return tables


def export_text_table(source: StoredTable, database: Database, target: str) -> None:
    """Append a CSV table to a database table, matching columns by position."""
    paths = list(source.folders().values())
    if not paths:
        raise ValueError(f"{source.name} has not been stored yet")
    reader = database.spark.read.schema(database.read(target).schema)
    # A value that does not match its column type must fail the export instead of becoming null.
    df = reader.options(**CSV.read_options).csv(paths, mode="FAILFAST")
    database.append(target, df)


def export_reports(warehouse: Warehouse, database: Database) -> None:
    """Append the stored reports to their typed database tables, which are created if missing."""
    for source, target, schema in zip(
        get_report_tables(warehouse), EXPORTED_TABLES, EXPORTED_SCHEMAS
    ):
        database.create(target, schema)
        export_text_table(source, database, target)
