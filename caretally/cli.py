"""The command line: ``python -m caretally --help``."""

from __future__ import annotations

import inspect
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally import reports
from caretally.functions.display import format_rate, format_total
from caretally.operators import dashboard
from caretally.operators.source_order import BLOCK_ROWS
from caretally.plans.dashboard.rollups import read_dashboard_star, write_missing_rollups
from caretally.plans.loading.csv_blocks import load_lists_in_blocks
from caretally.plans.loading.strict import load_files
from caretally.plans.quality import checks
from caretally.plans.storage.relational import export_loads
from caretally.plans.storage.reset import reset
from caretally.session import get_session
from caretally.sources import catalog, csv_extracts
from caretally.sources.csv_extracts import DEFAULT_DIALECT, Dialect, ExtractFile
from caretally.sources.database import SETTINGS_PREFIX, Database
from caretally.sources.warehouse import Warehouse
from caretally.streaming.dashboard import WarehouseDashboard
from caretally.streaming.ingest import CsvIngestJob
from caretally.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob

DEFAULT_DATABASE = "caretally"


def _build_csv_dialect(options: Namespace) -> Dialect:
    return Dialect(
        (*DEFAULT_DIALECT.null_tokens, *options.null), options.multi_line, options.cr
    )


def _reset(spark: SparkSession, options: Namespace) -> int:
    """Create the warehouse, or empty an existing one."""
    reset(Warehouse(spark, options.warehouse), options.database)
    return 0


def _register(spark: SparkSession, options: Namespace) -> int:
    """Show the warehouse's finished loads in a catalog database, for SQL users."""
    catalog.register(Warehouse(spark, options.warehouse), options.database)
    return 0


def _load(spark: SparkSession, options: Namespace) -> int:
    """Load CSV files in the given order: all of them, or none if any is missing or faulty."""
    files = [ExtractFile.at(path) for path in options.files]
    if options.in_blocks:
        return _load_in_blocks(Warehouse(spark, options.warehouse), files, options)
    result = load_files(
        Warehouse(spark, options.warehouse), files, _build_csv_dialect(options)
    )
    if not result.accepted:
        print("Nothing was loaded.", *result.refusals, sep="\n")
        return 1
    for file in files:
        print(f"{file.path}: {result.rows_loaded[file.file_id]} rows loaded")
    return 0


def _load_in_blocks(
    warehouse: Warehouse, files: list[ExtractFile], options: Namespace
) -> int:
    tell = partial(print, flush=True)
    blocks = load_lists_in_blocks(
        warehouse, {1: files}, _build_csv_dialect(options), options.in_blocks, tell
    )
    return int(not blocks.where(F.col("status") != "committed").isEmpty())


def _run_stream(job: StreamJob, stream: DataFrame, options: Namespace) -> int:
    if options.once:
        job.drain(stream)
    else:
        job.start(stream, options.period).awaitTermination()
    return 0


def _watch(spark: SparkSession, options: Namespace) -> int:
    """Load CSV files as they arrive in a folder, setting bad lines aside."""
    dialect = _build_csv_dialect(options)
    job = CsvIngestJob(
        spark, options.progress, Warehouse(spark, options.warehouse), dialect
    )
    return _run_stream(
        job, csv_extracts.stream_folder(spark, options.folder, dialect), options
    )


def _follow(spark: SparkSession, options: Namespace) -> int:
    """Keep stored dashboard panels current as loads finish."""
    warehouse = Warehouse(spark, options.warehouse)
    job = WarehouseDashboard(
        warehouse, options.results, options.facility, options.specialty
    )
    return _run_stream(job, warehouse.finished_loads(), options)


def _rollup(spark: SparkSession, options: Namespace) -> int:
    """Sum the new loads once, so that the dashboard no longer reads their facts."""
    print(
        f"{write_missing_rollups(Warehouse(spark, options.warehouse))} loads rolled up"
    )
    return 0


def _options(spark: SparkSession, options: Namespace) -> int:
    """List the facility names and specialties that the dashboard can be filtered by."""
    offered = dashboard.get_filter_options(
        read_dashboard_star(Warehouse(spark, options.warehouse))
    )
    for row in offered.orderBy("filter_name", "ordinal").toLocalIterator():
        print(row.filter_name, row.option_value, sep="\t")
    return 0


def _dashboard(spark: SparkSession, options: Namespace) -> int:
    """Print the headline figures, the monthly series and the busiest facilities."""
    figure = F.coalesce(format_rate(F.col("rate")), format_total(F.col("total")))
    while True:
        star = read_dashboard_star(Warehouse(spark, options.warehouse))
        chosen = star.restrict(options.facility, options.specialty, options.ignore_case)
        panels = dashboard.with_query_timestamp(
            dashboard.panels(dashboard.compute_panel_totals(chosen))
        )
        rows = sorted(panels.withColumn("figure", figure).collect())
        for row in rows:
            print(row.panel, row.competencia or "", row.label, row.figure, sep="\t")
        print(f"Queried at {rows[0].consultado_text}", flush=True)
        if options.every is None:
            return 0
        time.sleep(options.every)


def _check(spark: SparkSession, options: Namespace) -> int:
    """Count the breaches of each kind of constraint; the exit status is 1 if there are any."""
    star = Warehouse(spark, options.warehouse).star()
    counts = {name: found.count() for name, found in checks.run_checks(star).items()}
    for name, count in counts.items():
        print(f"{name}: {count}")
    return int(any(counts.values()))


def _export(spark: SparkSession, options: Namespace) -> int:
    """Append new members and facts to the database that spark.caretally.jdbc.* describes."""
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit(f"Set {SETTINGS_PREFIX}url to the database's JDBC address")
    for table, rows in export_loads(
        Warehouse(spark, options.warehouse), database
    ).items():
        print(f"{table}: {rows} rows exported")
    return 0


def _report(spark: SparkSession, options: Namespace) -> int:
    """Run a report on a warehouse or on a folder of Parquet tables."""
    report = reports.get_available_reports()[options.name]
    if options.target:
        if "target" not in inspect.signature(report).parameters:
            raise SystemExit(f"{options.name} stores nothing, so it takes no --target")
        report = partial(report, target=options.target)
    with reports.fresh(report, spark, options.data_dir) as result:
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.rows, truncate=False)
    return 0


def _describe_reports(chosen: str | None) -> None:
    descriptions = {
        name: inspect.getdoc(report)
        for name, report in reports.get_available_reports().items()
    }
    if chosen:
        print(descriptions[chosen])
    else:
        for name, description in descriptions.items():
            print(f"{name}: {description.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="caretally", description="Monthly health-care attendances on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Callable[[SparkSession, Namespace], int], warehouse: bool = True
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        if warehouse:
            command.add_argument("warehouse", help="the folder of the warehouse")
        return command

    for run in (_reset, _register):
        add(run).add_argument(
            "--database", default=DEFAULT_DATABASE, help="its name in the catalog"
        )

    load = add(_load)
    load.add_argument(
        "files", nargs="+", help="Latin-1 CSV files, or folders of their parts"
    )
    load.add_argument(
        "--in-blocks",
        nargs="?",
        type=int,
        const=BLOCK_ROWS,
        metavar="ROWS",
        help="report progress by block, and keep the blocks before a faulty one",
    )

    watch = add(_watch)
    watch.add_argument("folder", help="the folder that files arrive in")
    watch.add_argument(
        "progress", help="a folder for the stream's progress and its broken lines"
    )

    follow = add(_follow)
    follow.add_argument(
        "results", help="a folder for the stream's progress and the panels"
    )

    for stream in (watch, follow):
        stream.add_argument(
            "--period",
            default=DEFAULT_TRIGGER_INTERVAL,
            help="how often to look for input",
        )
        stream.add_argument(
            "--once", action="store_true", help="stop when no input is left"
        )

    for reader in (load, watch):
        reader.add_argument("--cr", action="store_true", help="lines end in CR alone")
        reader.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks in quoted fields",
        )
        reader.add_argument(
            "--null",
            action="append",
            default=[],
            metavar="TEXT",
            help="another field content that means no value; may be repeated",
        )

    add(_rollup)
    add(_options)

    board = add(_dashboard)
    for filtered in (board, follow):
        filtered.add_argument(
            "--facility", action="append", help="a name; may be repeated"
        )
        filtered.add_argument(
            "--specialty", action="append", help="a specialty; may be repeated"
        )
    board.add_argument(
        "--ignore-case", action="store_true", help="match filters in any case"
    )
    board.add_argument(
        "--every", type=float, metavar="SECONDS", help="refresh until interrupted"
    )

    add(_check)
    add(_export)

    listing = commands.add_parser("reports", help="List the reports, or describe one.")
    listing.add_argument(
        "name", nargs="?", choices=reports.get_available_reports(), metavar="name"
    )
    report = add(_report, warehouse=False)
    report.add_argument(
        "name",
        choices=reports.get_available_reports(),
        metavar="name",
        help="see 'reports'",
    )
    report.add_argument(
        "data_dir", help="a warehouse, or a folder of <table>.parquet tables"
    )
    report.add_argument("--target", help="keep what the report stores in this folder")
    report.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    report.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    if options.command == "reports":
        _describe_reports(options.name)
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("caretally").setLevel(logging.INFO)
    return options.run(get_session(), options)
