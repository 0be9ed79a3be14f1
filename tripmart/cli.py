"""The command line: one command for each job that a scheduler or a person starts."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tripmart.execution import release_scratch
from tripmart.models.staging import conform_trips, stage_fhv
from tripmart.models.star import dim_locations
from tripmart.periods import ALL_TIME, Period, parse_date, parse_moment
from tripmart.plans import backfill, file_loads, ingest, raw_tables, star_schema
from tripmart.plans.editions import FAILED, MonthLoad
from tripmart.plans.elt import STEPS, Elt
from tripmart.plans.republished import PublishedTrips
from tripmart.quality.checks import CheckResult
from tripmart.quality.gates import publish_checked_days, quarantine_invalid_trips
from tripmart.schemas import TAXI_TYPES
from tripmart.session import build_session
from tripmart.sinks import compaction
from tripmart.sinks.database import DEFAULT_BATCH_SIZE, Database
from tripmart.sinks.warehouse import Warehouse
from tripmart.sources.manifest import DEFAULT_TAXI_TYPES
from tripmart.sources.monthly import Month, list_monthly_files
from tripmart.sources.tables import SOURCE_SCHEMAS, SourceTables
from tripmart.streaming import loads, totals
from tripmart.streaming.runner import StreamRun, read_stream
from tripmart.streaming.sessions import BaseSessions

Query = Callable[[SparkSession, str], DataFrame]
Command = Callable[[Warehouse, Namespace], Sequence[CheckResult] | None]

QUERY_PACKAGES = (
    "sources",
    "plans",
    "models",
    "history",
    "quality",
    "analytics",
    "graphs",
    "learning",
)
WINDOWED_STREAMS = ("staging", "daily-report", "demand-windows")
STREAMS = ("lines", *WINDOWED_STREAMS, "zone-revenue", "base-sessions", "quality")


def named_queries() -> dict[str, Query]:
    """Every query that runs on a folder of source tables."""
    return discover_queries(
        *[import_module(f"tripmart.{package}.queries") for package in QUERY_PACKAGES]
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """The public functions that the modules define, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_file(warehouse: Warehouse, options: Namespace) -> None:
    """Replace a table by a CSV or Parquet file, and show ten of its rows."""
    loaded = file_loads.load_file(warehouse, options.path, options.table)
    print(f"Loaded {loaded.row_count} rows")
    loaded.sample().show()


def load_database(warehouse: Warehouse, options: Namespace) -> None:
    """Replace a table of a relational database by a CSV or Parquet file."""
    database = Database(
        options.url,
        json.loads(options.properties.read_text()) if options.properties else {},
    )
    count = file_loads.load_file_to_database(
        warehouse.spark, options.path, database, options.table, options.batch_size
    )
    print(f"Loaded {count} rows")


def load_lookups(warehouse: Warehouse, options: Namespace) -> list[CheckResult]:
    """Replace the zone and payment lookups from CSV files."""
    return file_loads.load_lookups(warehouse, options.zones, options.payments).checks


def load_years(warehouse: Warehouse, options: Namespace) -> None:
    """Append whole years of the source tables to the raw tables."""
    raw_tables.load_years(
        warehouse, SourceTables(warehouse.spark, options.data).taxis, options.years
    )


def backfill_files(warehouse: Warehouse, options: Namespace) -> list[CheckResult]:
    """Load the gzipped monthly files that are new, unfinished or corrected into the raw tables."""
    listing = list_monthly_files(warehouse.spark, *options.source)
    job = backfill.FileBackfill(warehouse, options.landing)
    return _to_check_results(
        job.run(listing, options.start, options.end, options.taxi_types, options.reload)
    )


def sync_files(warehouse: Warehouse, options: Namespace) -> list[CheckResult]:
    """Keep the table of published trips in step with a folder of gzipped monthly files."""
    return _to_check_results(
        PublishedTrips(warehouse).sync(options.source, options.landing)
    )


def backfill_tables(warehouse: Warehouse, options: Namespace) -> None:
    """Copy months of the source tables to the raw tables, going on where an earlier run stopped."""
    sources = SourceTables(warehouse.spark, options.data).taxis
    backfill.ResumableBackfill(warehouse, sources).run(options.start, options.end)


def build_star(warehouse: Warehouse, options: Namespace) -> list[CheckResult]:
    """Build and test the star schema, from the warehouse's raw tables or from a folder of source tables."""
    if options.data:
        source = SourceTables(warehouse.spark, options.data)
        built = star_schema.build_star_schema(
            warehouse, source.taxis, source.zones, source.fhv
        )
    else:
        built = star_schema.build_star_schema(
            warehouse, raw_tables.read_raw_trips(warehouse)
        )
    return list(built.tests.values())


def ingest_files(warehouse: Warehouse, options: Namespace) -> None:
    """Append each month's first sound file to the table of ingested trips."""
    elt = Elt(warehouse, options.grain)
    listing = list_monthly_files(warehouse.spark, *options.source)
    switches = {"full_refresh": options.full_refresh, "quoted_csv": options.quoted}
    ingest.ingest_trips(
        elt.raw, listing, options.start, options.end, options.taxi_types, **switches
    )


def run_window(warehouse: Warehouse, options: Namespace) -> list[CheckResult]:
    """Ingest a window's files, then replace staging and the daily report by that window."""
    elt = Elt(warehouse, options.grain)
    listing = list_monthly_files(warehouse.spark, *options.source)
    switches = {"full_refresh": options.full_refresh, "quoted_csv": options.quoted}
    return elt.run(
        listing, options.start, options.end, options.taxi_types, **switches
    ).checks


def rebuild(warehouse: Warehouse, options: Namespace) -> list[CheckResult]:
    """Build staging or the daily report for a window from the table before it, without ingesting again."""
    window = Period(options.start, options.end)
    return Elt(warehouse, options.grain).build(
        options.step, window, options.downstream, options.full_refresh
    )


def refresh(warehouse: Warehouse, options: Namespace) -> list[CheckResult]:
    """Redo one window of staging and the daily report, keeping all other rows."""
    return Elt(warehouse, options.grain).refresh(Period(options.start, options.end))


def catch_up(warehouse: Warehouse, options: Namespace) -> list[CheckResult]:
    """Refresh every scheduled window of a backlog that is not finished yet."""
    return Elt(warehouse, options.grain).catch_up(options.start, options.end)


def check(warehouse: Warehouse, options: Namespace) -> list[CheckResult]:
    """Check staging and the daily report without rebuilding them."""
    return Elt(warehouse, options.grain).check()


def quarantine(warehouse: Warehouse, options: Namespace) -> None:
    """Split the ingested rows into a table of valid trips and one of the others, with their reasons."""
    raw = Elt(warehouse, options.grain).raw.read()
    quarantine_invalid_trips(
        raw, warehouse.table("valid_trips"), warehouse.table("invalid_trips")
    ).show()


def publish(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the days of the daily report that pass its checks, and hold back the rest."""
    report = Elt(warehouse, options.grain).report.read()
    days = publish_checked_days(
        report, warehouse.table("published_days"), warehouse.table("held_back_days")
    )
    days.groupBy("published").count().show()


def compact(warehouse: Warehouse, options: Namespace) -> None:
    """Merge the small files of a partitioned table's partitions, without changing its rows."""
    partitions = compaction.compact(
        warehouse.stored_table(options.table), options.target_mb * 2**20
    )
    partitions.groupBy("rewritten").sum("files_before", "files_after").show()


def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Keep a table current from the files that arrive in the folders of the source tables."""
    source = SourceTables(warehouse.spark, options.data)
    elt = Elt(warehouse, options.grain)
    run = StreamRun(options.checkpoint, options.interval)
    window = Period(options.start, options.end)
    if window != ALL_TIME and options.job not in WINDOWED_STREAMS:
        raise ValueError(
            f"Only the streams {', '.join(WINDOWED_STREAMS)} take a start or an end"
        )

    def arriving(table: str) -> DataFrame:
        return read_stream(warehouse.spark, source.path(table), SOURCE_SCHEMAS[table])

    match options.job:
        case "lines":
            running = loads.LineLoader(warehouse).start(
                arriving("landed_lines"), source.landed_files, run
            )
        case "staging":
            running = loads.start_staging(elt, arriving("ingested_trips"), run, window)
        case "daily-report":
            running = loads.start_daily_report(
                elt, arriving("ingested_trips"), source.payments, run, window
            )
        case "zone-revenue":
            table, locations = warehouse.table("live_zone_revenue"), dim_locations(
                source.zones
            )
            yellow = arriving("yellow_tripdata")
            green = arriving("green_tripdata")
            running = totals.start_zone_revenue(table, yellow, green, locations, run)
        case "demand-windows":
            table, trips = totals.demand_table(warehouse), conform_trips(
                arriving("yellow_tripdata"), "yellow"
            )
            running = totals.start_demand_windows(
                table, trips, dim_locations(source.zones), window, run
            )
        case "base-sessions":
            running = BaseSessions(warehouse, grain=options.grain).start(
                stage_fhv(arriving("fhv_tripdata")), run
            )
        case _:
            running = totals.start_quality_monitor(
                warehouse.table("fetch_checks"), arriving("ingested_trips"), run
            )
    running.awaitTermination()


def query(warehouse: Warehouse, options: Namespace) -> None:
    """Run a named query on a folder of source tables, and show or save its result."""
    _write_or_show(
        named_queries()[options.name](
            warehouse.spark, options.data, **options.parameters
        ),
        options,
    )


def sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run a SQL statement on the warehouse's tables and views, and show or save its result."""
    catalog = warehouse.spark.catalog
    previous = catalog.currentDatabase()
    catalog.setCurrentDatabase(warehouse.name)
    try:
        _write_or_show(warehouse.spark.sql(options.statement), options)
    finally:
        catalog.setCurrentDatabase(previous)


def _to_check_results(months: dict[Month, MonthLoad]) -> list[CheckResult]:
    failed = sum(load.status == FAILED for load in months.values())
    return [CheckResult("months_loaded", len(months), failed, not failed)]


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _argument(parse: Callable[[str], object], text: str) -> object:
    try:
        return parse(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"A setting must be written NAME=VALUE, not {text!r}")
    return name, value


def _build_parent_parser(*arguments: tuple[str, dict]) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    for flag, details in arguments:
        parser.add_argument(flag, **details)
    return parser


def _build_range_parser(parse: Callable[[str], object], form: str) -> ArgumentParser:
    details = {"required": True, "type": partial(_argument, parse), "help": form}
    return _build_parent_parser(("--start", details), ("--end", details))


def _build_monthly_files_parser(default_types: Sequence[str]) -> ArgumentParser:
    return _build_parent_parser(
        (
            "--source",
            {
                "required": True,
                "nargs": "+",
                "help": "folders of monthly files, preferred first",
            },
        ),
        (
            "--taxi-types",
            {"nargs": "+", "choices": TAXI_TYPES, "default": default_types},
        ),
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tripmart", description="A warehouse for taxi and for-hire trip records."
    )
    parser.add_argument(
        "--warehouse", default="tripmart", help="the catalog database to work in"
    )
    parser.add_argument("--location", help="where a new warehouse keeps its files")
    parser.add_argument(
        "--grain",
        choices=("day", "month"),
        default="month",
        help="the schedule of windowed loads",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="exit with status 1 if a check or a month's load fails",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *shared: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    file_and_table = _build_parent_parser(("path", {}), ("table", {}))
    data = _build_parent_parser(
        ("--data", {"required": True, "help": "the folder of source tables"})
    )
    output = _build_parent_parser(
        ("--output", {"help": "a new folder to save the result in, as Parquet"})
    )
    dates = _build_range_parser(parse_date, "yyyy-MM-dd")
    times = _build_range_parser(parse_moment, "yyyy-MM-dd, with or without a time")
    moment = partial(_argument, parse_moment)
    landing = _build_parent_parser(
        (
            "--landing",
            {"required": True, "help": "a shared folder for the unpacked files"},
        )
    )
    full_refresh = _build_parent_parser(
        ("--full-refresh", {"action": "store_true", "help": "start the table anew"})
    )
    quoted = _build_parent_parser(
        (
            "--quoted",
            {
                "action": "store_true",
                "help": "fields of CSV files may stand in double quotes",
            },
        )
    )

    add(load_file, file_and_table)
    database = add(load_database, file_and_table)
    database.add_argument("--url", required=True, help="the JDBC URL")
    database.add_argument(
        "--properties", type=Path, help="a JSON file with user, password and the like"
    )
    database.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    add(load_lookups, _build_parent_parser(("zones", {}), ("payments", {})))
    add(load_years, data).add_argument("years", nargs="+", type=int)
    unpacking = add(
        backfill_files, _build_monthly_files_parser(TAXI_TYPES), dates, landing
    )
    unpacking.add_argument(
        "--reload",
        action="store_true",
        help="load the months again even if they are unchanged",
    )
    add(sync_files, landing).add_argument(
        "--source", required=True, help="the folder of monthly files"
    )
    add(backfill_tables, data, dates)
    add(build_star).add_argument("--data", help="the folder of source tables")
    add(
        ingest_files,
        _build_monthly_files_parser(DEFAULT_TAXI_TYPES),
        dates,
        full_refresh,
        quoted,
    )
    add(
        run_window,
        _build_monthly_files_parser(DEFAULT_TAXI_TYPES),
        dates,
        full_refresh,
        quoted,
    )
    building = add(
        rebuild, _build_parent_parser(("step", {"choices": STEPS})), times, full_refresh
    )
    building.add_argument(
        "--downstream", action="store_true", help="also build the steps after it"
    )
    add(refresh, times)
    add(catch_up, dates)
    add(check)
    add(quarantine)
    add(publish)
    merging = add(compact, _build_parent_parser(("table", {})))
    merging.add_argument(
        "--target-mb",
        type=int,
        default=compaction.TARGET_FILE_BYTES // 2**20,
        help="per file",
    )
    streaming = add(stream, _build_parent_parser(("job", {"choices": STREAMS})), data)
    streaming.add_argument(
        "--checkpoint", required=True, help="a shared folder for the stream's progress"
    )
    streaming.add_argument(
        "--interval",
        help='such as "1 minute"; without it, stop when all files are read',
    )
    streaming.add_argument(
        "--start", type=moment, default=ALL_TIME.start, help="leave out earlier pickups"
    )
    streaming.add_argument(
        "--end",
        type=moment,
        default=ALL_TIME.end,
        help="leave out this and later pickups",
    )
    named = add(query, data, output)
    named.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="%(choices)s"
    )
    named.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="the query's own parameters, as JSON",
    )
    add(sql, _build_parent_parser(("statement", {})), output)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status. Without ``spark``, a session is started and stopped for it."""
    options = build_parser().parse_args(arguments)
    if spark is not None:
        return _run(spark, options)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    # Tables that outlive the command need a metastore. Two commands leave no such tables.
    catalog = "in-memory" if options.command in (query, load_database) else "hive"
    spark = build_session(
        options.master,
        {"spark.sql.catalogImplementation": catalog, **dict(options.conf)},
    )
    try:
        return _run(spark, options)
    finally:
        release_scratch(spark)
        spark.stop()


def _run(spark: SparkSession, options: Namespace) -> int:
    results = (
        options.command(Warehouse(spark, options.warehouse, options.location), options)
        or ()
    )
    return int(options.strict and not all(result.passed for result in results))
