"""Restore archived data to the day partitions, release files and tables that file-based jobs read.

Rows are written unchanged.
"""

from tillstream.concurrency import run_concurrently
from tillstream.jobs import load
from tillstream.sinks import text
from tillstream.sinks.tables import StoredTable, Warehouse
from tillstream.sources.archive import read_table


def keyed_days(warehouse: Warehouse, archive: str) -> str:
    """Restore the landed lines to ``year=/month=/day=`` partitions and return the root path."""
    root = warehouse.path("keyed_days")
    text.write_hive_day_partitions(
        read_table(warehouse.spark, archive, "landed_lines"), root
    )
    return root


def bare_days(warehouse: Warehouse, archive: str) -> str:
    """Restore the landed lines to ``yyyy/MM/dd`` partitions and return the root path."""
    root = warehouse.path("bare_days")
    text.write_plain_day_partitions(
        read_table(warehouse.spark, archive, "landed_lines"), root
    )
    return root


def release(warehouse: Warehouse, archive: str, table_name: str) -> str:
    """Restore ``network_lines`` or ``country_lines`` to files and return their directory."""
    output_dir = warehouse.path(table_name)
    text.write_release(read_table(warehouse.spark, archive, table_name), output_dir)
    return output_dir


def restore_release_files(warehouse: Warehouse, archive: str) -> list[str]:
    """Restore the blocks and locations files concurrently and return their directories."""
    return run_concurrently(
        warehouse.spark,
        lambda: release(warehouse, archive, "network_lines"),
        lambda: release(warehouse, archive, "country_lines"),
    )


def restore_purchases_table(warehouse: Warehouse, archive: str) -> StoredTable:
    """Restore the purchases as the warehouse's fact table."""
    table = load.purchases_table(warehouse)
    # The archive was written from a table partitioned by day, so no shuffle is needed.
    table.overwrite(read_table(warehouse.spark, archive, "purchases"), rebalance=False)
    return table
