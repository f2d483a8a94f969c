"""The command line. Run it with ``python -m tillstream`` or through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream import plans, schemas
from tillstream.functions.ipv4 import register_sql_functions
from tillstream.jobs import load, maintain, publish, refresh, retention
from tillstream.session import build_session
from tillstream.sinks.database import Database
from tillstream.sinks.day_folders import DayFolders
from tillstream.sinks.tables import Warehouse
from tillstream.sources.landed import day_folders, stream_inbox
from tillstream.streaming import ingest, reports
from tillstream.streaming.control import await_termination

STREAMS = {
    "land": ingest.land_by_day,
    "drop-resent": ingest.drop_resent,
    "top-categories": reports.keep_top_categories,
    "top-products": reports.keep_top_products,
    "hourly-sales": reports.keep_hourly_sales,
    "busy-addresses": reports.alert_on_busy_addresses,
}
GEOLOCATION_STREAMS = {
    "locate": ingest.locate_purchases,
    "top-countries": reports.keep_top_countries,
}


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over an archive, and show or save its result."""
    with Warehouse.dropping_scratch(spark):
        result = plans.get_all_queries()[args.name](spark, args.archive)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=80)


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the text files that arrive in an inbox."""
    lines = stream_inbox(spark, args.inbox)
    warehouse = _open_warehouse(spark, args)
    geodata = _read_geo_tables(warehouse) if args.job in GEOLOCATION_STREAMS else []
    await_termination(
        (STREAMS | GEOLOCATION_STREAMS)[args.job](
            lines, *geodata, warehouse, args.every
        )
    )


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the new files in delivered day folders, of either layout, to the purchases table."""
    warehouse = _open_warehouse(spark, args)
    if args.day:
        added = load.load_into_day(warehouse, args.root, args.day)
    elif day_folders(spark, args.root):
        added = load.append_new_files(warehouse, args.root)
    else:
        raise SystemExit(
            f"{args.root} has no day folders; name the day of its files with --day"
        )
    print(f"new files loaded: {added}")


def run_geodata(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the networks and countries tables with a release."""
    warehouse = _open_warehouse(spark, args)
    load.overwrite_from_release(warehouse, "networks", args.networks, schemas.NETWORKS)
    load.overwrite_from_release(
        warehouse, "countries", args.countries, schemas.COUNTRIES
    )


def run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move misfiled purchases to the day on which they were made."""
    maintain.repair_day_partitions(load.purchases_table(_open_warehouse(spark, args)))


def run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of the landed days and the purchases table; list unused folders."""
    warehouse = _open_warehouse(spark, args)
    table = load.purchases_table(warehouse)
    landed = DayFolders(spark, warehouse.path(load.LANDED))
    maintain.compact(table)
    landed.compact()
    for folder in table.unused_folders() + landed.unused_folders():
        print(folder)


def run_retire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the days before a cutoff out of the purchases table, keeping their rows and totals."""
    retention.archive_partitions(_open_warehouse(spark, args), args.before)


def run_functions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Install the address functions in the warehouse's database, for any SQL session to call."""
    register_sql_functions(spark, _open_warehouse(spark, args).database)


def run_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the three warehouse reports over the purchases table as text tables."""
    warehouse = _open_warehouse(spark, args)
    table = load.purchases_table(warehouse)
    if not table.folders():
        raise SystemExit(
            "the warehouse has no purchases yet; run load or refresh first"
        )
    publish.store_reports(table.read(), *_read_geo_tables(warehouse), warehouse)


def run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the stored reports to the database that the Spark settings name."""
    publish.export_reports(_open_warehouse(spark, args), Database.from_settings(spark))


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land and load an inbox, load a geolocation release and store the warehouse reports."""
    lines = stream_inbox(spark, args.inbox)
    refresh.refresh_reports(
        lines, args.networks, args.countries, _open_warehouse(spark, args)
    )


def run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    """The recurring run: load the inbox and deliveries, repair, compact and store the reports."""
    lines = stream_inbox(spark, args.inbox)
    warehouse = _open_warehouse(spark, args)
    refresh.refresh_warehouse(
        lines, args.delivered, *_read_geo_tables(warehouse), warehouse
    )


def run_publish(spark: SparkSession, _: argparse.Namespace) -> None:
    """Replace the three published database tables. The Spark settings name all inputs."""
    publish.publish_reports(spark)


def run_spending(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the spending reports over all year=/month=/day= folders under a root."""
    categories, _ = publish.print_spending_reports(spark, args.root)
    categories.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Purchase-event analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="folder for tables and checkpoints"
    )
    warehouse.add_argument("--database", default="tillstream", help="catalog database")
    inbox = argparse.ArgumentParser(add_help=False)
    inbox.add_argument(
        "--inbox", required=True, help="folder into which senders drop text files"
    )
    release = argparse.ArgumentParser(add_help=False)
    release.add_argument(
        "--networks", required=True, help="the release's file of address blocks"
    )
    release.add_argument(
        "--countries", required=True, help="the release's file of locations"
    )

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(run=run)
        return added

    commands.add_parser("queries", help="List the ready-made queries.")
    query = command(run_query)
    query.add_argument("name", choices=plans.get_all_queries(), metavar="NAME")
    query.add_argument("archive")
    query.add_argument("--rows", type=int, default=20, help="rows to show")
    query.add_argument("--output", help="new folder for the whole result, as Parquet")
    stream = command(run_stream, inbox, warehouse)
    stream.add_argument("job", choices=STREAMS | GEOLOCATION_STREAMS)
    stream.add_argument(
        "--every", help='keep running, with a batch every "1 minute" or so'
    )
    delivery = command(run_load, warehouse)
    delivery.add_argument("root")
    delivery.add_argument(
        "--day", type=date.fromisoformat, help="load all files into this day"
    )
    command(run_geodata, release, warehouse)
    command(run_repair, warehouse)
    command(run_compact, warehouse)
    command(run_retire, warehouse).add_argument(
        "--before", type=date.fromisoformat, required=True
    )
    command(run_functions, warehouse)
    command(run_store, warehouse)
    command(run_export, warehouse)
    command(run_refresh, inbox, release, warehouse)
    update = command(run_update, inbox, warehouse)
    update.add_argument(
        "--delivered", action="append", default=[], help="a root of day folders"
    )
    command(run_publish)
    command(run_spending).add_argument("root")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(plans.get_all_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(build_session(f"tillstream {args.command}"), args)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.warehouse)


def _read_geo_tables(warehouse: Warehouse) -> list[DataFrame]:
    tables = [
        warehouse.table("networks", schemas.NETWORKS),
        warehouse.table("countries", schemas.COUNTRIES),
    ]
    if not all(table.folders() for table in tables):
        raise SystemExit(
            "the warehouse has no geolocation data yet; run the geodata command first"
        )
    return [table.read() for table in tables]
