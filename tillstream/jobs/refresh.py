"""End-to-end pipelines from raw lines and delivered files to the stored reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstream.concurrency import run_concurrently
from tillstream.jobs import load, maintain, publish
from tillstream.schemas import COUNTRIES, NETWORKS
from tillstream.sinks.day_folders import DayFolders
from tillstream.sinks.tables import StoredTable, Warehouse
from tillstream.streaming import control, ingest


def refresh_reports(
    lines: DataFrame, networks_file: str, countries_file: str, warehouse: Warehouse
) -> publish.Reports[StoredTable]:
    """Ingest the available lines, reload the geolocation tables and write the reports.

    Ingestion resumes from its checkpoint, so only new lines are parsed, and every later stage
    overwrites its output. The job is safe to rerun after an interruption at any point.
    """

    def ingest_purchases() -> DataFrame:
        control.await_termination(ingest.land_by_day(lines, warehouse))
        load.register_landing_table(warehouse, warehouse.path(ingest.LANDED))
        return load.purchases_table(warehouse).read()

    purchases, networks, countries = run_concurrently(
        warehouse.spark,
        ingest_purchases,
        lambda: load.overwrite_from_release(
            warehouse, "networks", networks_file, NETWORKS
        ),
        lambda: load.overwrite_from_release(
            warehouse, "countries", countries_file, COUNTRIES
        ),
    )
    return publish.store_reports(purchases, networks, countries, warehouse)


def refresh_warehouse(
    lines: DataFrame,
    delivery_roots: Sequence[str],
    networks: DataFrame,
    countries: DataFrame,
    warehouse: Warehouse,
) -> publish.Reports[StoredTable]:
    """Run the recurring refresh: load purchases, run maintenance and report on the full table.

    Loads new lines from the stream and new files from the day folders under ``delivery_roots``.
    Misplaced rows are then moved to the correct partition, and the landing folders are compacted.
    Each stage tracks its own progress, so the next run completes an interrupted one.

    Compaction spends much of its time listing and moving files that no other stage reads, so it
    runs concurrently with all the work on the table.
    """

    def update_table_and_reports() -> publish.Reports[StoredTable]:
        for root in delivery_roots:
            load.append_new_files(warehouse, root)
        table = load.purchases_table(warehouse)
        maintain.repair_day_partitions(table)
        return publish.store_reports(table.read(), networks, countries, warehouse)

    control.await_termination(ingest.land_by_day(lines, warehouse))
    landing_folders = DayFolders(warehouse.spark, warehouse.path(ingest.LANDED))
    reports, _ = run_concurrently(
        warehouse.spark, update_table_and_reports, landing_folders.compact
    )
    return reports
