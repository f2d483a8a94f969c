"""Load purchase files and geolocation releases into warehouse tables, leaving sources in place."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.analytics import quality
from tillstream.concurrency import run_concurrently
from tillstream.files import FileSystemClient, literal
from tillstream.functions import times, wire
from tillstream.operators import parsing
from tillstream.operators.lookup import Lookup
from tillstream.operators.recovery import recover_lines
from tillstream.schemas import DAY_COLUMNS, PURCHASE_COLUMNS
from tillstream.scratch import checkpoint
from tillstream.sinks.tables import (
    TEXT_LINES,
    Batch,
    StoredTable,
    Warehouse,
    partition_clause,
    register_external_table,
)
from tillstream.sources import landed, release

LANDED = "landed"

_LOADED_FILES = schemas.columns(
    path=schemas.TEXT, length=schemas.BIGINT, load=schemas.INT
)
_FILES_PER_LOAD = 100_000


def purchases_table(warehouse: Warehouse) -> StoredTable:
    """Return the typed purchases fact table, partitioned by day."""
    return warehouse.table("purchases", schemas.PURCHASES, DAY_COLUMNS)


def load_days(table: StoredTable, root: str) -> None:
    """Load each ``yyyy/MM/dd`` folder, overwriting the corresponding partition."""
    table.replace_partitions(
        parsing.parse_purchases(landed.read_bare_days(table.spark, root))
    )


def load_into_day(warehouse: Warehouse, path: str, day: date) -> int:
    """Append new files to the ``day`` partition, ignoring purchase dates. Return the file count."""

    def read_files(files: list[str]) -> DataFrame:
        lines = warehouse.spark.read.text(list(map(literal, files))).toDF("line")
        return lines.withColumns(times.day_columns(lit(day)))

    return _append_unloaded_files(warehouse, [path], read_files)


def append_new_files(warehouse: Warehouse, root: str) -> int:
    """Append new files in either day-folder layout to their partitions. Return the file count."""
    spark = warehouse.spark
    if FileSystemClient(spark, root).absolute(root) == warehouse.path(LANDED):
        raise ValueError(f"the lines in {root} are loaded as they land")
    folders = landed.day_folders(spark, root)
    return _append_unloaded_files(
        warehouse, folders, lambda files: landed.read_day_files(spark, files)
    )


def merge_missing(
    table: StoredTable, quarantine: StoredTable, day_lines: DataFrame, batch: Batch
) -> None:
    """Deduplicate a batch of purchases and insert those not already in any partition of the table.

    Lines without a parseable date cannot be deduplicated and are written to ``quarantine``.
    The table is scanned, but only rows whose hash matches an incoming row are compared in full.
    """
    non_blank_lines = day_lines.where(~wire.is_blank(col("line")))
    quarantine.append(parsing.undated_lines(non_blank_lines), batch)

    incoming = checkpoint(quality.deduplicate(parsing.parse_dated_purchases(day_lines)))
    row_hash = xxhash64(*PURCHASE_COLUMNS).alias("digest")
    hash_lookup = Lookup(incoming.select(row_hash))
    hash_matches = hash_lookup.join(
        table.read().select("*", row_hash), ["digest"], "semi"
    )
    existing = hash_matches.select(struct(*PURCHASE_COLUMNS).alias("stored")).distinct()
    table.append(
        incoming.join(existing, struct(*PURCHASE_COLUMNS) == col("stored"), "anti")
    )


def load_with_quarantine(
    lines: DataFrame, warehouse: Warehouse, batch: Batch
) -> list[StoredTable]:
    """Append well-formed lines to ``valid_purchases``, and the rest to ``quarantined_lines``.

    Quarantined lines are stored as is, with the failed rule in ``verdict``. Return both tables.
    """
    validated = parsing.with_parsed(
        lines, "verdict", wire.verdict(wire.split_fields(col("line")))
    )
    is_valid = col("verdict") == "ok"
    valid_purchases = (
        parsing.with_purchase(validated.where(is_valid))
        .withColumns(times.day_columns(col("purchase_date")))
        .drop("line", "verdict")
    )
    table = warehouse.table("valid_purchases", valid_purchases.schema, DAY_COLUMNS)
    quarantine = warehouse.table("quarantined_lines", validated.schema)
    run_concurrently(
        warehouse.spark,
        lambda: table.append(valid_purchases, batch),
        lambda: quarantine.append(validated.where(~is_valid), batch),
    )
    return [table, quarantine]


def load_recovered_lines(
    lines: DataFrame, warehouse: Warehouse, batch: Batch
) -> list[StoredTable]:
    """Append recoverable malformed lines to ``recovered_purchases``, partitioned by purchase day.

    Other malformed lines are appended unchanged to ``unrecoverable_lines``. Return both tables.
    """
    malformed = checkpoint(recover_lines(lines))
    is_recovered = col("status") == "recovered"
    recovered = (
        malformed.where(is_recovered)
        .withColumns(times.day_columns(col("purchase_date")))
        .drop("line", "status")
    )
    table = warehouse.table("recovered_purchases", recovered.schema, DAY_COLUMNS)
    quarantine = warehouse.table("unrecoverable_lines", lines.schema)
    run_concurrently(
        warehouse.spark,
        lambda: table.append(recovered, batch),
        lambda: quarantine.append(malformed.where(~is_recovered), batch),
    )
    return [table, quarantine]


def register_landing_table(warehouse: Warehouse, root: str) -> DataFrame:
    """Register Hive-style day partitions as an external table and return their purchases.

    The ``landed_lines`` table has one partition per folder, and the ``landed_purchases`` view
    parses its lines into typed columns. Rerunning registers any new partitions.
    """
    spark = warehouse.spark
    table = warehouse.qualified("landed_lines")
    view = warehouse.qualified("landed_purchases")
    root = FileSystemClient(spark, root).absolute(root)
    register_external_table(
        spark, table, root, landed.KEYED_LINES, DAY_COLUMNS, TEXT_LINES
    )
    folders = landed.day_folders(spark, root, [landed.KEYED])
    if partitions := [partition_clause(folder[len(root) + 1 :]) for folder in folders]:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {wire.build_purchases_sql(table)}")
    return spark.table(view)


def overwrite_from_release(
    warehouse: Warehouse, name: str, path: str, schema: StructType
) -> DataFrame:
    """Overwrite a geolocation table with a release, and return the table."""
    return warehouse.store(
        name, release.read_release(warehouse.spark, path, schema)
    ).read()


def _append_unloaded_files(
    warehouse: Warehouse, paths: list[str], read_files: Callable[[list[str]], DataFrame]
) -> int:
    """Append files under ``paths`` that are not yet in ``loaded_files``, in bounded batches.

    Files are first recorded under their batch number, and count as loaded only once the purchases
    table commits that batch. An interrupted batch is therefore overwritten by the next run.
    """
    spark = warehouse.spark
    table = purchases_table(warehouse)
    manifest = warehouse.table("loaded_files", _LOADED_FILES, ["load"])
    source_files = checkpoint(landed.list_files(spark, paths))
    loaded_count = 0
    while True:
        batch = table.next_batch("files")
        loaded_files = (
            manifest.read()
            .where(col("load") < batch.number)
            .toDF("path", "known", "load")
        )
        new_or_changed = source_files.join(loaded_files, "path", "left").where(
            "NOT length <=> known"
        )
        files = new_or_changed.orderBy("load", "path").limit(_FILES_PER_LOAD).collect()
        if new_files := [
            (file.path, file.length, batch.number)
            for file in files
            if file.load is None
        ]:
            manifest.replace_partitions(spark.createDataFrame(new_files, _LOADED_FILES))
            table.append(
                parsing.parse_purchases(read_files([path for path, *_ in new_files])),
                batch,
            )
            loaded_count += len(new_files)
        if len(new_files) < len(files):
            raise ValueError(f"{files[-1].path} has changed since it was loaded")
        if len(new_files) < _FILES_PER_LOAD:
            return loaded_count
