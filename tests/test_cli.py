import pytest

from tests.support import assert_same_rows, list_data_files
from tillstream import plans
from tillstream.cli import main
from tillstream.plans import restore
from tillstream.sinks.database import URL, Database
from tillstream.sinks.text import write_purchase_lines
from tillstream.sources.archive import read_table


@pytest.fixture
def run(warehouse):
    options = ["--warehouse", warehouse.folder, "--database", warehouse.database]
    return lambda *args: main([*args, *options])


@pytest.fixture
def release(warehouse, awkward_archive):
    networks_path, countries_path = restore.restore_release_files(
        warehouse, awkward_archive
    )
    return ["--networks", networks_path, "--countries", countries_path]


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == plans.get_all_queries().keys()


def test_query_command_prints_or_writes_result(spark, sample, tmp_path, capsys):
    main(["query", "top_categories", sample])
    assert "purchases_by_category" in capsys.readouterr().out
    main(["query", "top_categories", sample, "--output", f"{tmp_path}/saved"])
    assert spark.read.parquet(f"{tmp_path}/saved").count() == 10


def test_loads_daily_partitions_and_exports_to_database(
    spark, run, release, tmp_path, setting
):
    partition_dir = tmp_path / "2019" / "04" / "05"
    partition_dir.mkdir(parents=True)
    for name in ("atlas", "banjo"):
        (partition_dir / name).write_text(
            f"{name},2.50,2019-04-04 10:00:00,Books,10.0.0.5\n"
        )
        run("load", str(tmp_path))
    run("compact")
    run("repair")
    with pytest.raises(SystemExit, match="no geolocation data"):
        run("store")
    run("geodata", *release)
    run("store")
    setting(URL, "jdbc:derby:memory:command_line;create=true")
    run("export")
    exported_df = Database.from_settings(spark).read("top_10_categories_by_purchases")
    assert_same_rows(exported_df, [("Books", 2)])


def test_streaming_commands_ingest_inbox_files(
    spark, warehouse, run, release, sample, tmp_path, capsys
):
    purchases_df = (
        read_table(spark, sample, "purchases")
        .where("purchase_date IS NOT NULL")
        .limit(500)
    )
    write_purchase_lines(purchases_df, f"{tmp_path}/sent", f"{tmp_path}/unsent")
    inbox_args = ["--inbox", f"{tmp_path}/sent"]
    run("refresh", *inbox_args, *release)
    run("stream", "top-categories", *inbox_args)
    assert warehouse.read("categories_top").count() == 10
    assert_same_rows(
        warehouse.read("live_top_categories"), warehouse.read("categories_top")
    )
    main(["spending", warehouse.path("landed")])
    assert "total_spending" in capsys.readouterr().out


def test_reports_are_consistent_across_refresh_repair_compact_and_store(
    warehouse, run, release, tmp_path
):
    def write_inbox_file(name, category):
        (tmp_path / name).write_text(
            f"{name},2.50,2019-04-04 10:00:00,{category},10.0.0.5\n"
        )

    with pytest.raises(SystemExit, match="no purchases yet"):
        run("store")
    write_inbox_file("atlas", "Books")
    run("refresh", "--inbox", str(tmp_path), *release)
    # Corrupt the first landed file so that reprocessing it would change the report.
    (landed_file,) = list_data_files(warehouse.path("landed"))
    landed_file.with_name(f".{landed_file.name}.crc").unlink()
    landed_file.write_text("spoilt\n")
    write_inbox_file("banjo", "Music")
    run("refresh", "--inbox", str(tmp_path), *release)
    for command in (
        ["repair"],
        ["compact"],
        ["store"],
        ["update", "--inbox", str(tmp_path)],
    ):
        run(*command)
        assert_same_rows(warehouse.read("categories_top"), [("Books", 1), ("Music", 1)])
    assert len(list_data_files(warehouse.path("landed/year=2019"))) == 1
    with pytest.raises(ValueError, match="loaded as they land"):
        run("load", warehouse.path("landed"))
    with pytest.raises(SystemExit, match="no day folders"):
        run("load", str(tmp_path))


def test_installed_functions_are_available_in_new_session(spark, warehouse, run):
    run("functions")
    run("functions")
    new_session = spark.newSession()
    new_session.catalog.setCurrentDatabase(warehouse.database)
    select_exprs = "convert_ip('128.0.0.1'), subnet_range_start('0.0.1.9/24'), subnet_range_end('x')"
    assert new_session.sql(f"SELECT {select_exprs}").first() == (1 - 2**31, 257, None)


def test_loads_file_into_given_partition_and_retires_it(
    warehouse, run, tmp_path, capsys
):
    (tmp_path / "sent").write_text("atlas,2.50,2019-04-04 10:00:00,Books,10.0.0.5\n")
    run("load", str(tmp_path), "--day", "2019-04-01")
    assert "new files loaded: 1" in capsys.readouterr().out
    run("retire", "--before", "2019-04-02")
    assert warehouse.read("purchases").isEmpty()
    assert warehouse.read("retired_purchases").select(
        "product_name", "day"
    ).first() == ("atlas", 1)
