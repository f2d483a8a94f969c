"""Table maintenance jobs. Each job rewrites only the affected partitions."""

import math
from collections.abc import Iterator
from datetime import timedelta
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    month,
    pmod,
    xxhash64,
    year,
)

from tillstream.analytics import blocks, quality, sales, trends
from tillstream.functions import times
from tillstream.operators.parsing import parse_dated_purchases
from tillstream.sinks.layout import TARGET_FILE_BYTES, rebalance_for_write
from tillstream.sinks.tables import Batch, StoredTable, Warehouse

_TOTALS_KEY = ("year", "month", "purchase_day", sales.CATEGORY)


def repair_day_partitions(table: StoredTable) -> None:
    """Move rows to the partition matching their purchase date. Undated rows are not moved.

    Both source and target partitions are rewritten, but only the misplaced rows are shuffled.
    """
    expected_day = times.day_columns(col("purchase_date"))
    source_and_target = explode(
        array(table.partition_name(), table.partition_name(expected_day))
    )
    partitions_df = (
        table.read()
        .where(quality.is_in_wrong_partition())
        .select(source_and_target)
        .distinct()
    )
    affected_partitions = [name for (name,) in partitions_df.collect()]
    if affected_partitions:
        df = table.read(affected_partitions)
        is_misplaced = quality.is_in_wrong_partition().eqNullSafe(True)
        moved_df = rebalance_for_write(
            df.where(is_misplaced).withColumns(expected_day), table.partition_by
        )
        table.replace_partitions(
            df.where(~is_misplaced).union(moved_df),
            affected_partitions,
            rebalance=False,
        )


def compact(table: StoredTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition that has more files than its size requires.

    Each partition gets one task, and so one file, per ``target_bytes``: large partitions are
    written by many tasks and small ones by a single task. Sizes come from the file listing, so
    partitions that need no compaction are never read.
    """
    plan, total_tasks = [], 0
    for name, (num_files, size_bytes) in table.file_counts_and_sizes().items():
        num_tasks = math.ceil(size_bytes / target_bytes)
        if 0 < num_tasks < num_files:
            plan.append(
                {"_partition": name, "_first_task": total_tasks, "_tasks": num_tasks}
            )
            total_tasks += num_tasks
    if not plan:
        return
    # The plan is safe to broadcast: it has at most one small row per table partition.
    plan_df = broadcast(table.spark.createDataFrame(pa.Table.from_pylist(plan)))
    df = (
        table.read([entry["_partition"] for entry in plan])
        .withColumn(
            "_split", xxhash64("_metadata.file_name", "_metadata.file_block_start")
        )
        .join(plan_df, table.partition_name() == col("_partition"))
    )
    task_id = (col("_first_task") + pmod("_split", "_tasks")).cast("int")
    table.replace_partitions(df.repartitionById(total_tasks, task_id), rebalance=False)


def initialize_daily_totals(warehouse: Warehouse, purchases: DataFrame) -> StoredTable:
    """Return the table of totals by day and category, backfilled from ``purchases`` only once."""
    totals = _compute_daily_totals(purchases, late=False)
    table = warehouse.table("daily_totals", totals.schema, ["year", "month"])
    table.merge(totals, _merge_totals, Batch("history", 0))
    return table


def merge_late_lines(table: StoredTable, lines: DataFrame, batch: Batch) -> None:
    """Merge late-arriving raw lines into the daily totals, skipping batches already applied."""
    table.merge(
        _compute_daily_totals(parse_dated_purchases(lines), late=True),
        _merge_totals,
        batch,
    )


def read_daily_totals(table: StoredTable) -> DataFrame:
    return table.read().select(
        "purchase_day",
        sales.CATEGORY,
        "purchases",
        "late_purchases",
        sales.amount_spent(),
    )


def batch_by_arrival_time(
    event_lines: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Split archived lines into batches that cover equal intervals of ``received_at``."""
    received_at = col("received_at")
    min_time, max_time = event_lines.agg(F.min(received_at), F.max(received_at)).first()
    if min_time is not None:
        interval = (max_time - min_time) // num_batches + timedelta(microseconds=1)
        boundaries = (
            times.timestamp_ntz_literal(min_time + interval * i)
            for i in range(num_batches + 1)
        )
        for start, end in pairwise(boundaries):
            yield event_lines.where((received_at >= start) & (received_at < end))


def apply_release(
    table: StoredTable, release: DataFrame, warehouse: Warehouse, number: int
) -> DataFrame:
    """Insert, update and delete blocks to sync ``table`` with a release, and return the changes.

    The changes are first logged to ``network_changes`` under the release ``number`` and then
    applied from that log, so the next run completes an interrupted one. Numbers must increase.
    """
    diff_df = blocks.diff_releases(table.read(), blocks.deduplicate_blocks(release))
    versioned_df = diff_df.withColumn("release", lit(number))
    batch = Batch("releases", number)
    change_log = warehouse.table("network_changes", versioned_df.schema, ["release"])
    change_log.append(versioned_df, batch)

    changes = change_log.read().where(col("release") == number)
    upserts = changes.where(col("new").isNotNull()).select("network", "new.*")
    table.overwrite(table.read().join(changes, "network", "anti").union(upserts), batch)
    return changes.select(
        "network",
        "change",
        col("old.geoname_id").alias("old_geoname_id"),
        col("new.geoname_id").alias("new_geoname_id"),
    )


def _compute_daily_totals(purchases: DataFrame, late: bool) -> DataFrame:
    return trends.daily_totals(purchases).withColumns(
        {
            "late_purchases": col("purchases") if late else lit(0).cast("bigint"),
            "year": year("purchase_day"),
            "month": month("purchase_day"),
        }
    )


def _merge_totals(stored: DataFrame, more: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("purchases", "late_purchases", "cents")
    )
    return stored.unionByName(more).groupBy(*_TOTALS_KEY).agg(*sums)
