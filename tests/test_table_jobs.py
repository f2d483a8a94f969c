"""Tests for restart safety and partition isolation in the load and maintenance jobs."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, connect_duckdb, make_purchases_df
from tillstream import schemas
from tillstream.analytics import blocks
from tillstream.files import FileSystemClient
from tillstream.jobs import load, maintain, retention
from tillstream.plans import loading
from tillstream.sinks import text
from tillstream.sinks.layout import MAX_OPEN_FILES_KEY
from tillstream.sinks.tables import Batch, StoredTable
from tillstream.sources.archive import read_table


def line(product_name, day=4):
    return f"{product_name},1.00,2019-04-{day:02} 12:00:00,Books,10.0.0.5"


def land(root, day, *product_names):
    file = root / "2019" / "04" / f"{day:02}" / f"events.{product_names[0]}"
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{line(name)}\n" for name in product_names))
    return file


def read_product_days(table):
    return table.read().select("product_name", "day")


@pytest.fixture
def table(spark, warehouse):
    purchases_table = load.purchases_table(warehouse)
    purchases_table.overwrite(make_purchases_df(spark, [{}]))
    return purchases_table


def test_load_days_is_idempotent_and_keeps_source_files(table, tmp_path):
    file = land(tmp_path, 5, "banjo", "banjo")
    for _ in range(2):
        load.load_days(table, str(tmp_path))
    assert_same_rows(
        read_product_days(table), [("atlas", 4), ("banjo", 5), ("banjo", 5)]
    )
    assert file.exists()


def test_loads_each_file_once_regardless_of_target_day(table, warehouse, tmp_path):
    file = land(tmp_path, 5, "banjo")
    assert load.load_into_day(warehouse, str(file), date(2019, 4, 9)) == 1
    assert load.load_into_day(warehouse, str(file.parent), date(2019, 4, 9)) == 0
    land(tmp_path, 5, "cello [1] 50%")
    assert load.load_into_day(warehouse, str(file.parent), date(2019, 4, 10)) == 1
    assert load.append_new_files(warehouse, str(tmp_path)) == 0
    assert_same_rows(
        read_product_days(table), [("atlas", 4), ("banjo", 9), ("cello [1] 50%", 10)]
    )

    file.write_text(f"{line('banjo')}\n{line('diary')}\n")
    with pytest.raises(ValueError, match="has changed since it was loaded"):
        load.append_new_files(warehouse, str(tmp_path))


@pytest.mark.parametrize("commits", [1, 2])
def test_appends_new_files_exactly_once_after_interruption(
    table, warehouse, tmp_path, stop_once, monkeypatch, commits
):
    monkeypatch.setattr(load, "_FILES_PER_LOAD", 1)
    land(tmp_path, 5, "banjo")
    stop_once(FileSystemClient, "create_text", after_call=commits)
    with pytest.raises(InterruptedError):
        load.append_new_files(warehouse, str(tmp_path))
    hive_partition_dir = tmp_path / "year=2019" / "month=04" / "day=04"
    hive_partition_dir.mkdir(parents=True)
    (hive_partition_dir / "sent").write_text(line("cello"))
    for _ in range(2):
        load.append_new_files(warehouse, str(tmp_path))
    assert_same_rows(
        read_product_days(table), [("atlas", 4), ("banjo", 5), ("cello", 4)]
    )


def test_merge_is_idempotent_after_interruption(spark, table, warehouse, stop_once):
    # The line without a timestamp is synthetic.
    raw_lines = [
        (line("atlas"), 6),
        (line("banjo"), 6),
        (line("banjo"), 5),
        ("junk", 5),
        (" ", 5),
    ]
    lines_df = spark.createDataFrame(
        [(raw, 2019, 4, day) for raw, day in raw_lines], schemas.DAY_LINES
    )

    def run_merge():
        quarantine = warehouse.table("quarantine", schemas.DAY_LINES)
        load.merge_missing(
            load.purchases_table(warehouse), quarantine, lines_df, Batch("resend", 1)
        )

    stop_once(FileSystemClient, "create_text")
    with pytest.raises(InterruptedError):
        run_merge()
    run_merge()
    run_merge()
    assert_same_rows(read_product_days(table), [("atlas", 4), ("banjo", 5)])
    assert_same_rows(warehouse.read("quarantine"), [("junk", 2019, 4, 5)])


def test_parses_valid_lines_and_quarantines_invalid_lines(spark, warehouse):
    lines_df = spark.createDataFrame([(line("atlas"),), (line("a,b"),)], "line STRING")
    for _ in range(2):
        valid, quarantined = load.load_with_quarantine(
            lines_df, warehouse, Batch("feed", 0)
        )
    assert_same_rows(valid.read(), make_purchases_df(spark, [{}]))
    assert_same_rows(quarantined.read(), [(line("a,b"), "field_count")])


def test_repair_resumes_and_skips_unaffected_partitions(
    spark, table, warehouse, stop_once
):
    rows = [
        {"product_name": "strayed", "day": 5},
        {"product_name": "undated", "day": 6, "purchase_date": None},
        {"product_name": "early", "purchase_date": datetime(1970, 1, 1)},
    ]
    table.append(make_purchases_df(spark, rows))
    before = table.folders()
    stop_once(StoredTable, "_alter")
    with pytest.raises(InterruptedError):
        maintain.repair_day_partitions(table)

    table = load.purchases_table(warehouse)
    repaired = table.folders()
    maintain.repair_day_partitions(table)
    expected = [("atlas", 4), ("strayed", 4), ("undated", 6), ("early", 1)]
    assert_same_rows(read_product_days(table), expected)
    assert table.folders() == repaired
    unchanged_partitions = [
        name for name in before if repaired.get(name) == before[name]
    ]
    assert unchanged_partitions == ["year=2019/month=4/day=6"]


@pytest.mark.parametrize("days", [3, 40])
def test_repair_uses_concurrent_writers_for_unsorted_days(
    spark, table, monkeypatch, days
):
    timestamps = [
        datetime(2019, 5 + n % days // 28, 1 + n % days % 28) for n in range(3 * days)
    ]
    rows = [
        {"purchase_date": ts, "month": ts.month, "day": ts.day} for ts in timestamps
    ]
    original_save = DataFrameWriter.save
    open_file_limits = []

    def save_spy(writer, path):
        open_file_limits.append(int(spark.conf.get(MAX_OPEN_FILES_KEY)))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    table.overwrite(
        make_purchases_df(spark, [*rows, {"month": 5}]).coalesce(1), rebalance=False
    )
    maintain.repair_day_partitions(table)
    assert len(open_file_limits) == 2 and min(open_file_limits) > 1
    assert spark.conf.get(MAX_OPEN_FILES_KEY, None) is None
    assert_same_rows(table.read(), make_purchases_df(spark, [*rows, {}]))


def test_counts_each_late_batch_exactly_once(spark, warehouse, stop_once):
    late_df = spark.createDataFrame(
        [(line("banjo"),), (line("cello", 5),)], "line STRING"
    )

    def merge_late_batches():
        totals = maintain.initialize_daily_totals(
            warehouse, make_purchases_df(spark, [{}])
        )
        for batch_id in range(2):
            maintain.merge_late_lines(totals, late_df, Batch("feed", batch_id))
        return maintain.read_daily_totals(totals)

    stop_once(FileSystemClient, "create_text", after_call=2)
    with pytest.raises(InterruptedError):
        merge_late_batches()
    expected = [
        (date(2019, 4, 4), "Books", 3, 2, 3.0),
        (date(2019, 4, 5), "Books", 2, 2, 2.0),
    ]
    assert_same_rows(merge_late_batches(), expected)


def test_compaction_completes_after_interruption(spark, table, warehouse, stop_once):
    table.append(make_purchases_df(spark, [{}, {"day": 5}]))
    stop_once(FileSystemClient, "create_text")
    with pytest.raises(InterruptedError):
        maintain.compact(table)
    table = load.purchases_table(warehouse)
    assert [file_count for file_count, _ in table.file_counts_and_sizes().values()] == [
        1,
        1,
    ]
    assert_same_rows(
        read_product_days(table), [("atlas", 4), ("atlas", 4), ("atlas", 5)]
    )


def test_archiving_counts_rows_once_despite_interruption_and_late_data(
    spark, table, warehouse, stop_once
):
    expired = [
        {"day": 1},
        {"day": 2, "price": None},
        {"day": 3},
        {"month": 3, "day": 99},
    ]
    table.append(make_purchases_df(spark, expired))
    retained_folder = table.folders()["year=2019/month=4/day=4"]
    stop_once(FileSystemClient, "create_text", after_call=2)
    with pytest.raises(InterruptedError):
        retention.archive_partitions(warehouse, date(2019, 4, 4))
    assert_same_rows(
        retention.all_time_totals(warehouse), [("Books", "atlas", 5, 400, 0)]
    )

    retention.archive_partitions(warehouse, date(2019, 4, 2))
    load.purchases_table(warehouse).append(make_purchases_df(spark, expired[:1]))
    for _ in range(2):
        retention.archive_partitions(warehouse, date(2019, 4, 4))
    assert_same_rows(
        retention.all_time_totals(warehouse), [("Books", "atlas", 6, 500, 5)]
    )
    assert_same_rows(
        retention.retired_purchases(warehouse),
        make_purchases_df(spark, expired + expired[:1]),
    )
    assert list(load.purchases_table(warehouse).folders().values()) == [retained_folder]


def test_folder_compaction_preserves_all_lines(spark, awkward_archive):
    with connect_duckdb(awkward_archive) as conn:
        expected = conn.sql(
            """SELECT folder_date, count(DISTINCT file_id), 1, count(*), sum(strlen(line))
               FROM landed_lines GROUP BY folder_date"""
        ).fetchall()
    assert_same_rows(loading.compact_day_folders(spark, awkward_archive), expected)
