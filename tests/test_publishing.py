"""Test the database jobs against an embedded Derby database in the test JVM."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import assert_same_rows, make_purchases_df
from tillstream.jobs import export_check, publish
from tillstream.plans import file_steps, restore
from tillstream.schemas import INT, TEXT, columns
from tillstream.sinks import database as settings
from tillstream.sinks.database import Database
from tillstream.sinks.tables import CSV
from tillstream.sources.archive import read_tables

SCHEMA = columns(name=TEXT, n=INT)
ROWS = [("a", 1), (None, None), ("", 2)]


@pytest.fixture
def database(spark):
    return Database.from_settings_or_embedded(spark)


def test_replace_overwrites_table_even_when_schema_changes(spark, database):
    database.replace("report", spark.range(3))
    for _ in range(2):
        database.replace("report", spark.createDataFrame(ROWS, SCHEMA))
    assert_same_rows(database.read("report"), ROWS)
    tables_df = database.read(
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    )
    assert_same_rows(tables_df, [("REPORT",)])


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_write = Database._write
    retried_tables = []

    def duplicate_first_append(self, df, table, mode):
        original_write(self, df, table, mode)
        if mode == "append" and not retried_tables:
            retried_tables.append(table)
            original_write(self, df, table, mode)

    monkeypatch.setattr(Database, "_write", duplicate_first_append)
    database.replace("report", spark.createDataFrame(ROWS, SCHEMA))
    assert retried_tables
    assert_same_rows(database.read("report"), ROWS)


def test_failed_replace_preserves_existing_rows(spark, database):
    with database.transaction() as execute:
        execute('CREATE TABLE report ("name" VARCHAR(9), "n" INTEGER NOT NULL)')
    database.replace("report", spark.createDataFrame(ROWS[:1], SCHEMA))
    with pytest.raises(Py4JJavaError, match="cannot accept a NULL"):
        database.replace("report", spark.createDataFrame(ROWS[1:], SCHEMA))
    assert_same_rows(database.read("report"), ROWS[:1])


def test_replace_all_is_atomic(spark, database):
    with database.transaction() as execute:
        execute('CREATE TABLE strict ("name" VARCHAR(9), "n" INTEGER NOT NULL)')
    old_df, new_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in (ROWS[:1], ROWS[1:])
    )
    database.replace_all({"lenient": old_df, "strict": old_df})
    with pytest.raises(Py4JJavaError, match="cannot accept a NULL"):
        database.replace_all({"lenient": new_df, "strict": new_df})
    assert_same_rows(database.read("lenient"), ROWS[:1])


def test_export_fails_on_integer_overflow(spark, database, warehouse):
    overflow_table = warehouse.store(
        "r", spark.createDataFrame([("a", 2**40)]), [], CSV
    )
    database.create("target", SCHEMA)
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        publish.export_text_table(overflow_table, database, "target")
    assert database.read("target").isEmpty()


def test_export_requires_stored_reports(database, warehouse):
    with pytest.raises(ValueError, match="has not been stored yet"):
        publish.export_reports(warehouse, database)


def test_each_export_appends_to_typed_tables(
    spark, awkward_archive, database, warehouse
):
    input_dfs = read_tables(
        spark, awkward_archive, "purchases", "networks", "countries"
    )
    stored_tables = publish.store_reports(*input_dfs, warehouse)
    for _ in range(2):
        publish.export_reports(warehouse, database)
    for source, target, schema in zip(
        stored_tables, publish.EXPORTED_TABLES, publish.EXPORTED_SCHEMAS
    ):
        assert database.read(target).schema.simpleString() == schema.simpleString()
        assert database.read(target).count() == 2 * source.read().count() > 0


def test_standalone_steps_clean_up_database_tables(spark, awkward_archive, setting):
    setting(settings.URL, "jdbc:derby:memory:single_steps;create=true")
    assert file_steps.published_category_counts(spark, awkward_archive).count() > 10
    tables_query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    assert Database.from_settings(spark).read(tables_query).isEmpty()


def test_schema_check_reports_postgres_types_and_violations_offline(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(export_check, "MAX_INTEGER", 3)
    purchases_df = make_purchases_df(spark, [{}] * 3 + [{"product_name": "caf\0é!"}])
    countries_df = spark.createDataFrame([(None,), ("",)], "country_name STRING")
    assert_same_rows(
        export_check.check_target_schemas(purchases_df, countries_df, warehouse).drop(
            "target"
        ),
        [
            ("product_category", "text", 1, 5, 0),
            ("purchases_by_category", "integer", 1, 4, 1),
            ("product_category", "text", 2, 5, 0),
            ("product", "text", 2, 7, 1),
            ("purchases_count", "integer", 2, 3, 0),
            ("product_rank", "integer", 2, None, 0),
            ("country", "text", 1, 0, 0),
            ("spending", "double precision", 1, None, 0),
        ],
    )
    violations_df = warehouse.read(export_check.UNFIT).select("column_name")
    assert_same_rows(violations_df, [("purchases_by_category",), ("product",)])
    ddl_by_table = dict(warehouse.read(export_check.DEFINITIONS).collect())
    assert '"spending" FLOAT8' in ddl_by_table["top_countries_by_spending"]


def test_spending_job_prints_product_report(spark, awkward_archive, warehouse, capsys):
    root_path = restore.keyed_days(warehouse, awkward_archive)
    _, products_df = publish.print_spending_reports(spark, root_path)
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines and sorted(output_lines) == sorted(
        map(str, products_df.collect())
    )
