"""Command-line interface. Exits with a non-zero status on any failure."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs import Job, discover_jobs
from waybill.plans.maintenance.backfill import backfill_daily_fact
from waybill.plans.maintenance.customers import upsert_customers
from waybill.plans.maintenance.dimensions import sync_dimensions, widen_calendar
from waybill.plans.maintenance.increments import INCREMENT_TABLES, apply_increment
from waybill.plans.maintenance.snapshot import merge_log_batch
from waybill.plans.reports.pack import publish_reports
from waybill.plans.warehouse.comparison import compare_warehouses
from waybill.plans.warehouse.exports import publish_tables
from waybill.plans.warehouse.model import TABLES, Link
from waybill.plans.warehouse.refresh import refresh_warehouse, resume_refresh
from waybill.plans.warehouse.store import StoredWarehouse
from waybill.sources.database import Database
from waybill.sources.operational import SCHEMAS, open_source
from waybill.sources.tables import StoredTable, overwrite_parquet
from waybill.streaming.events import CleanEvents, HourlyActivity, IncidentFeed
from waybill.streaming.job import StreamOptions
from waybill.streaming.services import OverdueAssignments, ServiceSnapshot

PREVIEW_ROWS = 100

STREAMS = {
    "service-snapshot": ServiceSnapshot,
    "overdue-assignments": OverdueAssignments,
    "clean-events": CleanEvents,
    "hourly-activity": HourlyActivity,
    "incident-feed": IncidentFeed,
}

_LOCATION_HELP = {
    "source": "folder of the operational Parquet tables, or database:<name>",
    "warehouse": "folder of a stored warehouse",
    "target": "folder that the job writes to",
    "output": "folder for the results",
    "log": "folder of the batch's status log files",
    "increment": f"folder with the new rows of {', '.join(INCREMENT_TABLES)}",
    "old": "folder of the warehouse to compare with",
    "inbox": "folder in which new Parquet files arrive",
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild all or selected warehouse tables from the operational tables."""
    options = StoredWarehouse(spark, args.target).next_options(
        load_date=args.load_date,
        link=args.link and Link(args.link),
        first_day=args.first_day,
        last_day=args.last_day,
    )
    return refresh_warehouse(spark, args.source, args.target, options, args.tables)


def _resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resume an interrupted refresh."""
    return resume_refresh(spark, args.target)


def _reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate the twelve business reports from a stored warehouse."""
    return publish_reports(spark, StoredWarehouse(spark, args.warehouse), args.output)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the tables of a stored warehouse."""
    StoredWarehouse(spark, args.warehouse).register_views()
    return _write_if_requested(spark.sql(args.statement), args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Load warehouse tables into a SQL database."""
    warehouse = StoredWarehouse(spark, args.warehouse)
    database = Database.named(spark, args.database)
    renames = (
        json.loads(args.renames.read_text(encoding="utf-8")) if args.renames else None
    )
    publish_tables(
        warehouse, database, args.tables, args.recreate, args.text_layout, renames
    )


def _merge_batch(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of log rows into stored milestones and durations."""
    log_df = spark.read.schema(SCHEMAS["status_log"]).parquet(args.log)
    services_df = open_source(spark, args.source)["services"]
    merged = merge_log_batch(
        StoredTable(spark, args.target), log_df, services_df, args.batch
    )
    print(f"Batch {args.batch} {'is now' if merged else 'was already'} merged")


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the daily fact for months affected by late-arriving log rows."""
    warehouse = StoredWarehouse(spark, args.warehouse)
    return backfill_daily_fact(warehouse, args.source, args.target, args.since)


def _load_increment(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new log rows, incidents and customer edits, preserving surrogate keys."""
    warehouse = StoredWarehouse(spark, args.warehouse)
    applied = apply_increment(
        warehouse, args.source, args.increment, args.load_date, args.name
    )
    print(f"The load {'is now' if applied else 'was already'} applied")


def _sync_dimensions(spark: SparkSession, args: Namespace) -> None:
    """Sync courier and site dimensions from the source and recover previously unmatched facts."""
    changed = sync_dimensions(
        StoredWarehouse(spark, args.warehouse), args.source, args.load_date
    )
    print(f"Couriers and sites {'are now' if changed else 'were already'} up to date")


def _widen_calendar(spark: SparkSession, args: Namespace) -> None:
    """Extend the date dimension and backfill facts that were outside its range."""
    warehouse = StoredWarehouse(spark, args.warehouse)
    widen_calendar(
        warehouse, args.source, args.load_date, args.first_day, args.last_day
    )
    print(
        f"The calendar runs from {warehouse.options.first_day} to {warehouse.options.last_day}"
    )


def _diff(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the records that differ between two stored warehouses."""
    old = StoredWarehouse(spark, args.old)
    new = StoredWarehouse(spark, args.warehouse)
    return _write_if_requested(compare_warehouses(old, new), args.output)


def _upsert_customers(spark: SparkSession, args: Namespace) -> None:
    """Upsert customer edits into the stored dimension, preserving surrogate keys."""
    upsert_customers(
        StoredWarehouse(spark, args.warehouse), args.source, args.load_date
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from incoming files."""
    job = STREAMS[args.name](spark, args.inbox, args.source, args.target)
    options = StreamOptions(args.interval, args.max_files, args.state_partitions)
    job.start(options).awaitTermination()


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, check, export or model by name."""
    job = discover_jobs()[args.job]
    return _write_if_requested(
        job(spark, args.source, **_parse_job_parameters(job, args.set)), args.output
    )


def _write_if_requested(df: DataFrame, output_dir: str | None) -> DataFrame:
    return overwrite_parquet(df, output_dir) if output_dir else df


def _parse_job_parameters(job: Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into kwargs, inferring types from the job's defaults."""
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    parsers = {int: int, float: float, date: date.fromisoformat, type(None): str}
    param_parsers = {
        name: parsers[type(d)] for name, d in defaults.items() if type(d) in parsers
    }
    kwargs = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in param_parsers:
            raise SystemExit(
                f"{job.__name__} takes {', '.join(param_parsers) or 'nothing'}, not {name}"
            )
        kwargs[name] = param_parsers[name](value)
    return kwargs


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``command``."""
    parser = ArgumentParser(prog="waybill", description="Delivery analytics on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *locations: str) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for location in locations:
            sub.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return sub

    def add_date_arg(
        sub: ArgumentParser, flag: str, default: date | None, help_text: str
    ) -> None:
        sub.add_argument(flag, type=date.fromisoformat, default=default, help=help_text)

    def add_tables_arg(sub: ArgumentParser) -> None:
        sub.add_argument(
            "--tables", nargs="+", choices=TABLES, default=TABLES, metavar="TABLE"
        )

    refresh = add_command("refresh", _refresh, "source", "target")
    add_date_arg(
        refresh,
        "--load-date",
        date.today(),
        "date stamped on every row (default: today)",
    )
    add_date_arg(
        refresh, "--first-day", None, "first day of the calendar (default: as stored)"
    )
    add_date_arg(
        refresh, "--last-day", None, "last day of the calendar (default: as stored)"
    )
    add_tables_arg(refresh)
    refresh.add_argument(
        "--link",
        choices=[link.value for link in Link],
        help="tie sites and incidents to services by the customer's number, or by their own ids "
        "(default: as stored)",
    )

    add_command("resume", _resume, "target")
    add_command("reports", _reports, "warehouse", "output")

    sql = add_command("sql", _sql, "warehouse")
    sql.add_argument("statement")
    sql.add_argument("--output", help=_LOCATION_HELP["output"])

    publish = add_command("publish", _publish, "warehouse")
    publish.add_argument(
        "--database", required=True, help="name of a configured database"
    )
    publish.add_argument(
        "--recreate", action="store_true", help="create the tables anew, with keys"
    )
    publish.add_argument(
        "--text-layout", action="store_true", help="times and durations as text"
    )
    publish.add_argument(
        "--renames", type=Path, help="JSON file of table and column names to use"
    )
    add_tables_arg(publish)

    merge = add_command("merge-batch", _merge_batch, "source", "log", "target")
    merge.add_argument("--batch", type=int, required=True, help="number of the batch")

    backfill = add_command("backfill", _backfill, "source", "warehouse", "target")
    add_date_arg(
        backfill, "--since", None, "day of the last run (default: compare all history)"
    )

    increment = add_command(
        "load-increment", _load_increment, "source", "increment", "warehouse"
    )
    add_date_arg(
        increment,
        "--load-date",
        date.today(),
        "date stamped on changed rows (default: today)",
    )
    increment.add_argument(
        "--name", help="name to list the load under (default: its date)"
    )

    sync = add_command("sync-dimensions", _sync_dimensions, "source", "warehouse")
    add_date_arg(
        sync,
        "--load-date",
        date.today(),
        "date stamped on changed rows (default: today)",
    )

    widen = add_command("widen-calendar", _widen_calendar, "source", "warehouse")
    add_date_arg(
        widen,
        "--load-date",
        date.today(),
        "date stamped on changed rows (default: today)",
    )
    add_date_arg(
        widen, "--first-day", None, "first day of the calendar (default: as stored)"
    )
    add_date_arg(
        widen, "--last-day", None, "last day of the calendar (default: as stored)"
    )

    add_command("diff", _diff, "old", "warehouse").add_argument(
        "--output", help=_LOCATION_HELP["output"]
    )

    upsert = add_command("upsert-customers", _upsert_customers, "source", "warehouse")
    add_date_arg(
        upsert,
        "--load-date",
        date.today(),
        "date stamped on changed rows (default: today)",
    )

    stream = add_command("stream", _stream, "source", "inbox", "target")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream.add_argument(
        "--max-files", type=int, default=StreamOptions.max_files_per_batch
    )
    stream.add_argument("--state-partitions", type=int)

    jobs = add_command("run", _run).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        run = jobs.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        run.add_argument("--source", required=True, help=_LOCATION_HELP["source"])
        run.add_argument("--output", help=_LOCATION_HELP["output"])
        run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    result = args.command(SparkSession.builder.appName("waybill").getOrCreate(), args)
    if result is not None:
        result.show(PREVIEW_ROWS, truncate=60)
