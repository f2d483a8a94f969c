"""Validate the report export for PostgreSQL without a server, connection or credentials."""

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
)

from tillstream.analytics import sales
from tillstream.analytics.sales import CATEGORY, PRODUCT
from tillstream.jobs.publish import EXPORTED_SCHEMAS, EXPORTED_TABLES, Reports
from tillstream.scratch import checkpoint
from tillstream.sinks.database import Database
from tillstream.sinks.tables import Warehouse

# PostgreSQL's standard names for the type aliases that Spark emits, and its maximum INTEGER value.
STANDARD_NAMES = {"float4": "real", "float8": "double precision"}
MAX_INTEGER = 2**31 - 1

DEFINITIONS = "export_definitions"
UNFIT = "unfit_for_export"


def check_target_schemas(
    purchases: DataFrame, countries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return each exported column's type and validation statistics over all candidate rows.

    ``largest`` is the maximum count or string length in bytes, and ``unfit`` counts the values that
    the column would reject. The CREATE TABLE statements are stored in ``export_definitions``,
    and rejected rows are stored as JSON in ``unfit_for_export``.
    """
    spark = warehouse.spark
    postgres = Database(spark, "jdbc:postgresql:")
    statements = {
        target: postgres.definition(target, schema)
        for target, schema in zip(EXPORTED_TABLES, EXPORTED_SCHEMAS)
    }
    warehouse.store(
        DEFINITIONS, spark.createDataFrame(statements.items(), ["target", "statement"])
    )
    column_defs = [
        (target, name, STANDARD_NAMES.get(sql_type.lower(), sql_type.lower()))
        for target, statement in statements.items()
        for name, sql_type in re.findall(r'"(\w+)" (\w+)', statement)
    ]

    value_checks = reduce(
        DataFrame.union,
        (
            _cells(
                rows,
                target,
                {
                    name: sql_type
                    for table, name, sql_type in column_defs
                    if table == target
                },
            )
            for target, rows in zip(
                EXPORTED_TABLES, _build_report_candidates(purchases, countries)
            )
        ),
    )
    warehouse.store(
        UNFIT, value_checks.where("unfit").select("target", "column_name", "row")
    )
    column_stats = value_checks.groupBy("target", "column_name").agg(
        count("*").alias("candidates"),
        F.max("size").alias("largest"),
        count_if("unfit").alias("unfit"),
    )
    target_columns = spark.createDataFrame(
        column_defs, ["target", "column_name", "column_type"]
    )
    summary = target_columns.join(column_stats, ["target", "column_name"], "left")
    return summary.fillna(0, ["candidates", "unfit"])


def _build_report_candidates(
    purchases: DataFrame, countries: DataFrame
) -> Reports[DataFrame]:
    """Build the candidate rows for each report, without the columns added by ranking."""
    counts = checkpoint(
        sales.aggregate_totals(purchases, CATEGORY, PRODUCT).drop("cents")
    )
    return Reports(
        sales.roll_up(counts, CATEGORY).toDF(CATEGORY, "purchases_by_category"),
        counts.where(col(PRODUCT).isNotNull()).toDF(
            CATEGORY, "product", "purchases_count"
        ),
        countries.select(coalesce("country_name", lit("")).alias("country")).distinct(),
    )


def _cells(rows: DataFrame, target: str, column_types: dict[str, str]) -> DataFrame:
    """Unpivot to one row per input row and target column, with its ``size`` and ``unfit`` flag."""
    value_checks = []
    for name, sql_type in column_types.items():
        value = col(name) if name in rows.columns else lit(None)
        size = (octet_length(value) if sql_type == "text" else value).cast("bigint")
        is_invalid = value.contains("\0") if sql_type == "text" else size > MAX_INTEGER
        value_checks.append(
            struct(
                lit(name).alias("column_name"),
                size.alias("size"),
                is_invalid.alias("unfit"),
            )
        )
    row_json = to_json(struct(*rows.columns)).alias("row")
    return rows.select(
        lit(target).alias("target"), inline(array(*value_checks)), row_json
    )
