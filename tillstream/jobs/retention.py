"""Archive old daily partitions of the purchases table, preserving their rows and totals.

Archive runs are numbered. Each writes its rows and totals under its run number, and commits when
the purchases table drops the partitions under that same number. Output from a failed attempt is
therefore never counted, and the next attempt overwrites it, regardless of its cutoff.
"""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstream import schemas
from tillstream.analytics import sales
from tillstream.analytics.sales import CATEGORY, PRODUCT
from tillstream.concurrency import run_concurrently
from tillstream.jobs.load import purchases_table
from tillstream.schemas import (
    BIGINT,
    DAY,
    DAY_COLUMNS,
    INT,
    PURCHASE,
    PURCHASES,
    TEXT,
    columns,
)
from tillstream.sinks.tables import StoredTable, Warehouse

_ARCHIVE_RUN_COLUMN = "retirement"
_ARCHIVED_ROWS_SCHEMA = columns(columns(PURCHASE, retirement=INT), DAY)
_ARCHIVED_TOTALS_SCHEMA = columns(
    product_category=TEXT,
    product_name=TEXT,
    purchases=BIGINT,
    cents=schemas.CENTS,
    retirement=INT,
)


def archive_partitions(warehouse: Warehouse, cutoff: date) -> None:
    """Move the partitions before ``cutoff`` to ``retired_purchases`` and ``retired_totals``.

    No other partition is read. Late-arriving rows for an archived day are archived by the next run.
    """
    table = purchases_table(warehouse)
    expired_partitions = [
        name
        for name in table.folders()
        if tuple(map(int, re.findall(r"=(-?\d+)", name)))
        < (cutoff.year, cutoff.month, cutoff.day)
    ]
    if not expired_partitions:
        return
    batch = table.next_batch(_ARCHIVE_RUN_COLUMN)
    expired_df = table.read(expired_partitions).withColumn(
        _ARCHIVE_RUN_COLUMN, lit(batch.number)
    )

    def overwrite_run_partitions(
        target: StoredTable, df: DataFrame, rebalance: bool
    ) -> None:
        run_prefix = f"{_ARCHIVE_RUN_COLUMN}={batch.number}"
        stale_partitions = [
            name for name in target.folders() if name.partition("/")[0] == run_prefix
        ]
        target.replace_partitions(df, stale_partitions, rebalance)

    totals_df = sales.aggregate_totals(
        expired_df, CATEGORY, PRODUCT, _ARCHIVE_RUN_COLUMN
    )
    run_concurrently(
        warehouse.spark,
        lambda: overwrite_run_partitions(
            _archived_rows_table(warehouse), expired_df, rebalance=False
        ),
        lambda: overwrite_run_partitions(
            _archived_totals_table(warehouse), totals_df, rebalance=True
        ),
    )
    table.drop_partitions(expired_partitions, batch)


def retired_purchases(warehouse: Warehouse) -> DataFrame:
    """Return the archived rows as they were in the purchases table."""
    return _read_committed(
        _archived_rows_table(warehouse), purchases_table(warehouse)
    ).select(PURCHASES.names)


def all_time_totals(warehouse: Warehouse) -> DataFrame:
    """Return combined live and archived totals by category and product.

    The ``retired`` column counts the archived rows, which are not scanned.
    """
    table = purchases_table(warehouse)
    archived_df = _read_committed(_archived_totals_table(warehouse), table).withColumn(
        "retired", col("purchases")
    )
    live_df = sales.aggregate_totals(table.read(), CATEGORY, PRODUCT).withColumn(
        "retired", lit(0)
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("purchases", "cents", "retired"))
    return archived_df.unionByName(live_df).groupBy(CATEGORY, PRODUCT).agg(*sum_exprs)


def _archived_rows_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        "retired_purchases", _ARCHIVED_ROWS_SCHEMA, [_ARCHIVE_RUN_COLUMN, *DAY_COLUMNS]
    )


def _archived_totals_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        "retired_totals", _ARCHIVED_TOTALS_SCHEMA, [_ARCHIVE_RUN_COLUMN]
    )


def _read_committed(archive_table: StoredTable, purchases: StoredTable) -> DataFrame:
    is_committed = (
        col(_ARCHIVE_RUN_COLUMN) < purchases.next_batch(_ARCHIVE_RUN_COLUMN).number
    )
    return archive_table.read().where(is_committed).drop(_ARCHIVE_RUN_COLUMN)
