import pytest

from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    list_data_files,
    max_partition_fraction,
    local,
)
from tillstream.files import FileSystemClient
from tillstream.schemas import INT, TEXT, columns
from tillstream.sinks.layout import rebalance_for_write
from tillstream.sinks.tables import CSV, Batch, StoredTable, Warehouse

SCHEMA = columns(key=TEXT, value=INT, day=INT)
INITIAL_ROWS = [("a", 1, 1), (None, 2, 1), ("c", 3, 2)]
ADDITIONAL_ROWS = [("d", 4, 1), ("e", 5, 2), ("f", 6, 3)]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def open_table(warehouse):
    return lambda: warehouse.table("items", SCHEMA, ["day"])


@pytest.fixture
def table(open_table, frame):
    items_table = open_table()
    items_table.overwrite(frame(INITIAL_ROWS))
    return items_table


def test_append_keeps_existing_files_and_is_idempotent_per_batch(
    table, open_table, frame
):
    files_before = list_data_files(table.folders()["day=1"])
    table.append(frame(ADDITIONAL_ROWS), Batch("feed", 0))
    open_table().append(frame(ADDITIONAL_ROWS), Batch("feed", 0))
    assert_same_rows(table.read(), INITIAL_ROWS + ADDITIONAL_ROWS)
    assert set(files_before) < set(list_data_files(table.folders()["day=1"]))


def test_upsert_rewrites_only_affected_partitions_and_matches_null_keys(table, frame):
    folders_before = table.folders()
    table.upsert(frame([(None, 20, 1), ("g", 7, 4)]), ["key"])
    assert_same_rows(
        table.read(), [("a", 1, 1), (None, 20, 1), ("c", 3, 2), ("g", 7, 4)]
    )
    assert table.folders()["day=2"] == folders_before["day=2"]


def test_overwrite_drops_other_partitions_without_deleting_files(table, frame):
    folders_before = sorted(table.folders().values())
    table.overwrite(frame(ADDITIONAL_ROWS[1:]))
    assert_same_rows(table.read(), ADDITIONAL_ROWS[1:])
    assert table.unused_folders() == folders_before
    assert all(list_data_files(folder) for folder in folders_before)


def test_cleanup_removes_only_unused_folders_from_same_instance(
    table, open_table, frame
):
    previous_run_folders = sorted(table.folders().values())
    reopened = open_table()
    reopened.overwrite(frame(ADDITIONAL_ROWS))
    reopened.overwrite(frame(ADDITIONAL_ROWS[:1]))
    reopened.remove_own_leftovers()
    assert reopened.unused_folders() == previous_run_folders
    assert_same_rows(open_table().read(), ADDITIONAL_ROWS[:1])


@pytest.mark.parametrize(
    "step",
    [
        (StoredTable, "_write"),
        (FileSystemClient, "create_text"),
        (FileSystemClient, "_rename", 2),
    ],
)
def test_interrupted_append_is_applied_exactly_once(
    table, open_table, frame, stop_once, step
):
    stop_once(*step)
    with pytest.raises(InterruptedError):
        table.append(frame(ADDITIONAL_ROWS), Batch("feed", 0))
    open_table().append(frame(ADDITIONAL_ROWS), Batch("feed", 0))
    assert_same_rows(table.read(), INITIAL_ROWS + ADDITIONAL_ROWS)


@pytest.mark.parametrize("copied", [slice(None), slice(10)])
def test_recovers_from_partial_rename(table, open_table, frame, stop_once, copied):
    stop_once(FileSystemClient, "create_text")
    with pytest.raises(InterruptedError):
        table.append(frame(ADDITIONAL_ROWS))
    # Object store renames are not atomic: they can fail between the copy and the delete.
    (staged_file,) = list_data_files(table.unused_folders()[0])
    (local(table.folders()["day=1"]) / staged_file.name).write_bytes(
        staged_file.read_bytes()[copied]
    )
    for _ in range(2):
        assert_same_rows(open_table().read(), INITIAL_ROWS + ADDITIONAL_ROWS)


def test_partially_published_overwrite_completes_on_open(
    table, open_table, frame, stop_once
):
    stop_once(StoredTable, "_alter", after_call=2)
    with pytest.raises(InterruptedError):
        table.overwrite(frame(ADDITIONAL_ROWS))
    assert_same_rows(open_table().read(), ADDITIONAL_ROWS)


def test_restores_table_dropped_from_catalog(spark, table, open_table, frame):
    table.append(frame(ADDITIONAL_ROWS))
    spark.sql(f"DROP TABLE {table.name}")
    assert_same_rows(open_table().read(), INITIAL_ROWS + ADDITIONAL_ROWS)


def test_rejects_write_after_concurrent_modification(table, open_table, frame):
    open_table().append(frame(ADDITIONAL_ROWS))
    with pytest.raises(RuntimeError, match="has changed since it was opened"):
        table.overwrite(frame([]))
    assert_same_rows(table.read(), INITIAL_ROWS + ADDITIONAL_ROWS)


def test_open_rejects_conflicting_table_name(warehouse, open_table, frame):
    frame(INITIAL_ROWS).write.saveAsTable(warehouse.qualified("items"))
    with pytest.raises(ValueError, match="taken by another table"):
        open_table()


def test_supports_paths_with_spaces_and_quotes(spark, tmp_path, frame):
    warehouse = Warehouse(spark, "quoted", str(tmp_path / "it's here"))
    table = warehouse.store("items", frame(INITIAL_ROWS), ["day"])
    table.append(frame(ADDITIONAL_ROWS))
    assert_same_rows(table.read(), INITIAL_ROWS + ADDITIONAL_ROWS)


def test_csv_table_round_trips_edge_case_strings(warehouse, frame):
    rows = [
        (text, None, None)
        for text in ["\ufeff", *EDGE_CASE_TEXTS, '"', '""', "\\", "\r\n", "#"]
    ]
    table = warehouse.store("texts", frame(rows), file_format=CSV)
    assert_same_rows(table.read(), rows)


def test_csv_files_have_no_header(warehouse, frame):
    df = frame([("a,b", 1, 2), ("", None, 3)]).coalesce(1)
    (file,) = list_data_files(
        warehouse.store("plain", df, file_format=CSV).folders()[""]
    )
    assert file.read_text() == '"a,b",1,2\n"",,3\n'


def test_rebalance_splits_skewed_partition_across_tasks(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 64)
    skewed_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "id", "int(id / 1000) AS day"
    )
    assert max_partition_fraction(rebalance_for_write(skewed_df, ["day"])) <= 0.25


def test_scratch_warehouse_is_created_under_checkpoint_dir(spark, warehouse):
    assert local(warehouse.folder).parent == local(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_drops_only_scratch_warehouses_created_in_context(spark, warehouse, frame):
    with Warehouse.dropping_scratch(spark):
        inner_warehouse = Warehouse.scratch(spark)
        inner_warehouse.store("items", frame(INITIAL_ROWS))
    assert not spark.catalog.databaseExists(inner_warehouse.database)
    assert spark.catalog.databaseExists(warehouse.database)
