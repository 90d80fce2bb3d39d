"""The `tillroll` command: extract, load and report on retail invoice lines."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.end_to_end import run_end_to_end
from tillroll.jobs.extract import publish_records
from tillroll.jobs.reporting import Dashboard
from tillroll.operators.marts import TRANSACTIONS_TABLE
from tillroll.operators.messages import as_lines
from tillroll.plans.catalog import QUERIES
from tillroll.plans.inputs import write_stored_tables
from tillroll.session import build_session
from tillroll.settings import ENV_VARIABLES, Settings
from tillroll.sources.csv_files import read_records
from tillroll.sources.tables import BatchTable
from tillroll.sources.topics import DEFAULT_BATCH_LIMIT
from tillroll.streaming.alerts import ReturnAlerts
from tillroll.streaming.funnel import DailyFunnel
from tillroll.streaming.invoices import InvoiceSessions
from tillroll.streaming.live import (
    CountryTotals,
    CustomerTotals,
    HourlyWindows,
    WeeklyBestSellers,
)
from tillroll.streaming.load import DeclaredLoad, ExistingLoad, WarehouseLoad
from tillroll.streaming.progress import ProgressLog
from tillroll.streaming.runtime import DEFAULT_TRIGGER_INTERVAL, LiveJob, StreamOptions

MAX_DISPLAY_ROWS = 20

LIVE_JOBS: dict[str, Callable[[SparkSession, str], LiveJob]] = {
    "country-totals": CountryTotals,
    "customer-totals": CustomerTotals,
    "best-sellers": WeeklyBestSellers,
    "hourly-windows": HourlyWindows,
    "funnel": DailyFunnel,
    "sessions": InvoiceSessions,
    "return-alerts": ReturnAlerts,
}
# These compare the arrival of different invoices, which a topic of several partitions doesn't tell.
ORDER_SENSITIVE_JOBS = {"customer-totals", "sessions", "return-alerts"}


def publish(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Publish the records of CSV files as messages."""
    count = publish_records(
        read_records(spark, settings.csv_path),
        settings.topic(spark),
        BatchTable(spark, settings.folder("short_records")),
    )
    print(f"Published {count} messages.")


def load(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Stream the messages into the eight warehouse tables, and log each batch's progress."""
    warehouse = settings.warehouse(spark, args.existing)
    if args.existing:
        job = ExistingLoad(
            warehouse,
            BatchTable(spark, settings.folder("misfit_sales")),
            args.validate_first,
        )
    else:
        job = (DeclaredLoad if args.declared else WarehouseLoad)(
            warehouse, validate_first=args.validate_first
        )
    options = _stream_options(settings.folder("checkpoint"), args)
    source = settings.topic(spark).subscribe(options.checkpoint, args.batch_limit)
    ProgressLog(spark, settings.folder("progress")).run(job, source, options)


def watch(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Keep a live table current from the topic."""
    options = _stream_options(settings.folder(f"live/{args.name}/checkpoint"), args)
    source = settings.topic(spark).subscribe(
        options.checkpoint, args.batch_limit, args.name in ORDER_SENSITIVE_JOBS
    )
    _create_live_job(spark, settings, args.name).start(
        as_lines(source.messages), options.fed_by(source.feed)
    ).wait()


def show(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Show a live table as last published."""
    _write_or_show(_create_live_job(spark, settings, args.name).read(), args.output)


def report(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Refresh the dashboard's eight datasets from the warehouse."""
    warehouse = settings.warehouse(spark)
    dashboard = Dashboard(
        spark, settings.folder("exact_dashboard" if args.exact else "dashboard")
    )
    if args.exact:
        dashboard.refresh_exactly(warehouse.read(TRANSACTIONS_TABLE), args.line_limit)
    else:
        dashboard.refresh(warehouse.read, args.line_limit)
    dashboard.control_totals().show(truncate=False)


def run(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Publish, load until the topic is drained, and report."""
    dashboard = Dashboard(spark, settings.folder("dashboard"))
    run_end_to_end(
        read_records(spark, settings.csv_path),
        BatchTable(spark, settings.folder("short_records")),
        settings.topic(spark),
        settings.warehouse(spark),
        dashboard,
        StreamOptions(settings.folder("checkpoint"), trigger_interval=None),
        args.batch_limit,
    )
    dashboard.control_totals().show(truncate=False)


def sql(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Answer an SQL query over the warehouse tables."""
    _write_or_show(settings.warehouse(spark).query(args.text), args.output)


def snapshot(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Copy a warehouse of declared tables to a folder of input tables, for the ready-made queries."""
    write_stored_tables(settings.warehouse(spark), args.data_dir)


def query(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args.output)


def _stream_options(checkpoint: str, args: argparse.Namespace) -> StreamOptions:
    return StreamOptions(checkpoint, args.trigger_interval or None, args.drain)


def _create_live_job(spark: SparkSession, settings: Settings, name: str) -> LiveJob:
    return LIVE_JOBS[name](spark, settings.folder(f"live/{name}/tables"))


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def build_parser(defaults: Settings) -> argparse.ArgumentParser:
    """The parser of all commands. An option overrides the environment variable in its help."""
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    for variable, name in ENV_VARIABLES.items():
        option = f"--{name.replace('_', '-')}"
        default = getattr(defaults, name)
        parser.add_argument(
            option, default=default, help=f"${variable} (now: %(default)s)"
        )
    parser.add_argument(
        "--export-names",
        action="store_true",
        help="warehouse columns are named like InvoiceNo",
    )

    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("queries", help="List the ready-made queries.")
    of = {
        action: commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        for action in (publish, load, report, run, watch, show, sql, snapshot, query)
    }
    for action, command in of.items():
        command.set_defaults(action=action)

    def add(actions: Sequence, *names: str, **options) -> None:
        for action in actions:
            of[action].add_argument(*names, **options)

    add(
        [publish, load, run, watch],
        "--batch-limit",
        type=int,
        default=DEFAULT_BATCH_LIMIT,
        help="messages per batch",
    )
    add(
        [load, watch],
        "--trigger-interval",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="empty: batch after batch",
    )
    add(
        [load, watch],
        "--drain",
        action="store_true",
        help="stop once the backlog is loaded",
    )
    add(
        [load],
        "--validate-first",
        action="store_true",
        help="let a valid line replace an invalid first one",
    )
    tables = of[load].add_mutually_exclusive_group()
    tables.add_argument(
        "--declared",
        action="store_true",
        help="narrow column types, row ids and write times",
    )
    tables.add_argument(
        "--existing",
        action="store_true",
        help="append to the database's tables as they stand",
    )
    add(
        [report],
        "--line-limit",
        type=int,
        help="the most rows of the line dataset; by default all",
    )
    add(
        [report],
        "--exact",
        action="store_true",
        help="true means and distinct counts, from the sales",
    )
    add([watch, show], "name", choices=LIVE_JOBS)
    add([sql], "text")
    add([query], "name", choices=QUERIES, metavar="name")
    add(
        [snapshot, query],
        "data_dir",
        help="folder with one <table>.parquet per input table",
    )
    add(
        [show, sql, query],
        "--output",
        help=f"new Parquet folder for all rows; else {MAX_DISPLAY_ROWS} are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    defaults = Settings.from_environment()
    args = build_parser(defaults).parse_args(argv)
    if args.command == "queries":
        for name, function in QUERIES.items():
            print(f"{name:30} {function.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    settings = replace(
        defaults,
        **{
            name: getattr(args, name)
            for name in (*ENV_VARIABLES.values(), "export_names")
        },
    )
    spark = build_session(master=args.master)
    if args.action is not query:
        settings.check_home(spark)
    args.action(spark, settings, args)
