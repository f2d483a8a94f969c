"""Streaming ingestion jobs that land lines by day, parse and geolocate them, or deduplicate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, to_date, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.analytics import geolocation
from tillstream.concurrency import run_concurrently
from tillstream.functions import times, wire
from tillstream.jobs.load import LANDED, purchases_table
from tillstream.operators import parsing
from tillstream.operators.parsing import parse_dated_purchases, with_event_time
from tillstream.schemas import DAY, DAY_COLUMNS, TEXT, columns
from tillstream.sinks.day_folders import DayFolders
from tillstream.sinks.tables import Batch, StoredTable, Warehouse
from tillstream.streaming import control

LINES_PER_FILE = 700

REJECTED_TABLE = "rejected"
LOCATED_PURCHASES = "located_purchases"
UNDATED_LINES = "undated_lines"
DISTINCT_LINES_TABLE = "distinct_lines"


def land_by_day(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    lines_per_file: int = LINES_PER_FILE,
    load: bool = True,
) -> StreamingQuery:
    """Append raw lines as text files under ``landed``, partitioned by event date.

    With ``load``, each batch is also appended to the matching partitions of ``purchases``, so
    reports never reparse the text. Lines go to the ``rejected`` table if they have no event time to
    partition by, or contain a line break that would split the record. The source is read once, and
    each sink receives each batch exactly once, regardless of task or job failures.
    """
    spark = warehouse.spark
    folders = DayFolders(spark, warehouse.path(LANDED))
    rejected_table = warehouse.table(REJECTED_TABLE, lines.schema)
    table = purchases_table(warehouse) if load else None
    line = col("line")
    folder_date = col("folder_date")
    event_date = when(~wire.has_line_break(line), to_date(wire.event_time(line)))

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid_df = batch_df.where(folder_date.isNotNull())
        writes = [
            lambda: folders.append(
                valid_df, f"{batch.source}-{batch.number}", lines_per_file
            ),
            lambda: _append(
                rejected_table, batch_df.where(folder_date.isNull()), batch
            ),
        ]
        if table:
            purchases_df = parsing.parse_purchases(valid_df).withColumns(
                times.day_columns(folder_date)
            )
            writes.append(lambda: _append(table, purchases_df, batch))
        run_concurrently(spark, *writes)

    stream_df = lines.withColumn("folder_date", event_date)
    return control.for_each_batch(
        stream_df, route_batch, warehouse.checkpoint(LANDED), every
    )


def locate_purchases(
    lines: DataFrame,
    networks: DataFrame,
    countries: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append parsed purchases with their country to ``located_purchases``, partitioned by day.

    Lines without a parseable date go to ``undated_lines``. The geolocation data is indexed once,
    when the query starts.
    """
    index = geolocation.build_country_index(networks, countries)
    schema = columns(columns(parse_dated_purchases(lines).schema, country=TEXT), DAY)
    table = warehouse.table(LOCATED_PURCHASES, schema, DAY_COLUMNS)
    undated_table = warehouse.table(UNDATED_LINES, lines.schema)

    def enrich_batch(batch_df: DataFrame, batch: Batch) -> None:
        dated_df = parse_dated_purchases(batch_df).withColumns(
            times.day_columns(col("purchase_date"))
        )
        run_concurrently(
            warehouse.spark,
            lambda: _append(table, geolocation.geolocate_batch(dated_df, index), batch),
            lambda: _append(undated_table, parsing.undated_lines(batch_df), batch),
        )

    return control.for_each_batch(
        lines, enrich_batch, warehouse.checkpoint(LOCATED_PURCHASES), every
    )


def drop_resent(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate lines that have an event time and append new ones to ``distinct_lines``.

    ``dropDuplicates`` would shuffle every duplicate of a line to one task, whereas an aggregation
    combines them before the shuffle. A line is new if its only batch time is the current one.
    """
    deduplicated_df = (
        with_event_time(lines.select("line"))
        .where(col("event_time").isNotNull())
        .withColumn("batch_time", current_timestamp())
        .groupBy("line", "event_time")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    new_df = (
        deduplicated_df.where("is_new")
        .drop("is_new")
        .withColumns(times.day_columns(col("event_time")))
    )
    table = warehouse.table(DISTINCT_LINES_TABLE, new_df.schema, DAY_COLUMNS)
    with control.use_rocksdb_state_store(lines.sparkSession):
        return control.append_each_batch(
            new_df, table, warehouse.checkpoint(DISTINCT_LINES_TABLE), every
        )


def _append(table: StoredTable, df: DataFrame, batch: Batch) -> None:
    """Sync with commits made by other jobs, append the batch, and clean up staging folders."""
    table.catch_up()
    table.append(df, batch)
    table.remove_own_leftovers()
