"""Command-line interface to load and query a warehouse, or run a job on a directory of tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spillwatt import catalog
from spillwatt.errors import SpillwattError
from spillwatt.operators import provenance, quality
from spillwatt.operators.mart import build_from_period_totals
from spillwatt.plans.registers.jobs import read_plants
from spillwatt.session import build_session
from spillwatt.sources.archive import Archive
from spillwatt.sources.datasets import (
    MART_DATASETS,
    REGISTERED_DATASETS,
    list_trailing_months,
)
from spillwatt.sources.publishers import FolderPublisher, Publisher
from spillwatt.sources.tables import Tables
from spillwatt.warehouse import lineage, marts, staging, views
from spillwatt.warehouse.gate import Gate
from spillwatt.warehouse.incremental import staged_totals
from spillwatt.warehouse.landing import LoadOptions, land_files
from spillwatt.warehouse.layout import Warehouse
from spillwatt.warehouse.refresh import refresh

_MAX_SHOW_ROWS = 2**31 - 2
_QUALITY_THRESHOLD_NAMES = ("floor_pct", "nulls_pct", "unresolved_pct")
# Parsers for job parameter values, keyed by annotated type.
_TYPE_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _create_publisher(spark: SparkSession, args: argparse.Namespace) -> Publisher:
    if args.publisher:
        return FolderPublisher(spark, args.publisher)
    return Archive.of(Tables(spark, args.archive))


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(args.source or MART_DATASETS, args.months, args.end, args.force)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest and stage files, rebuild and validate the mart, and regenerate the report."""
    thresholds = {name: getattr(args, name) for name in _QUALITY_THRESHOLD_NAMES}
    gate = (
        Gate(read_plants(warehouse.spark, args.gate), **thresholds)
        if args.gate
        else None
    )
    publisher = _create_publisher(warehouse.spark, args)
    result = refresh(
        warehouse, publisher, _build_load_options(args), args.guard, gate=gate
    )
    _write_or_show(result.tally.orderBy("dataset"), args)
    result.require()


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest new and changed files into the raw layer."""
    landed_df = land_files(
        warehouse, _create_publisher(warehouse.spark, args), _build_load_options(args)
    )
    _write_or_show(
        landed_df.select("dataset", "file_period", "status", "bytes", "rows"), args
    )


def _stage(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stage or quarantine the landed files."""
    _write_or_show(
        staging.stage(warehouse, LoadOptions(args.source or MART_DATASETS)), args
    )


def _mart(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rebuild the mart from all staged data."""
    row_count = marts.write_mart(
        warehouse, build_from_period_totals(staged_totals(warehouse))
    )
    print(f"{row_count} rows written")


def _quality(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run data-quality checks on the stored mart and fail if any check fails."""
    check_results = quality.run_checks(warehouse.mart.read())
    _write_or_show(check_results.as_frame(warehouse.spark), args)
    check_results.require()


def _report(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Write the JSON report for the stored mart."""
    marts.write_report(warehouse, staged_totals(warehouse))
    print(warehouse.report_path)


def _manifest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the latest provenance record for each dataset and period."""
    _write_or_show(provenance.summarize_manifest(warehouse.manifest.records()), args)


def _lineage(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Trace each mart row to its published source files."""
    _write_or_show(lineage.build_mart_lineage(warehouse), args)


def _superseded(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """List superseded directories that can be deleted while no job is running."""
    for path in warehouse.superseded():
        print(path)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run SQL over the warehouse's tables and staged datasets."""
    views.register_tables(warehouse)
    views.register_staging(warehouse.spark, warehouse)
    _write_or_show(
        warehouse.spark.sql(views.load_saved_analyses().get(args.query, args.query)),
        args,
    )


def _parse_job_setting(job: catalog.Job, assignment: str) -> tuple[str, object]:
    name, _, text = assignment.partition("=")
    annotation = job.__annotations__.get(name) if name != "data_dir" else None
    param_type = next(
        (
            candidate
            for candidate in (annotation, *get_args(annotation))
            if candidate in _TYPE_PARSERS
        ),
        None,
    )
    if param_type is None:
        raise SpillwattError(
            f"{job.__name__} has no parameter {name} that text can set"
        )
    try:
        return name, _TYPE_PARSERS[param_type](text)
    except ValueError as error:
        raise SpillwattError(f"{name}: {error}") from error


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run one job on a directory of input tables."""
    job = catalog.jobs()[args.job]
    defaults = {"warehouse": warehouse.root, "strict": True}
    settings = {
        name: defaults[name]
        for name in inspect.signature(job).parameters
        if name in defaults
    }
    settings |= dict(_parse_job_setting(job, assignment) for assignment in args.set)
    _write_or_show(job(warehouse.spark, args.tables, **settings), args)


def month(text: str) -> str:
    """Validate a month argument and return it as ``YYYY-MM``."""
    return list_trailing_months(text, 1)[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spillwatt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    steps = (_ingest, _stage, _mart, _quality, _report)
    for action in (_refresh, *steps, _manifest, _lineage, _superseded, _sql, _run):
        command = subparsers.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__
        )
        command.set_defaults(action=action)
        command.add_argument(
            "--warehouse", required=action is not _run, help="warehouse folder"
        )
        if action not in (_mart, _report, _superseded):
            command.add_argument(
                "--output", help="new folder for the result, as Parquet"
            )
            # The other commands list files or checks, so their output is small enough to print in full.
            default_rows = 50 if action in (_lineage, _sql, _run) else _MAX_SHOW_ROWS
            command.add_argument(
                "--show", type=int, default=default_rows, help="rows to print otherwise"
            )
        commands[action] = command

    datasets = [dataset.name for dataset in REGISTERED_DATASETS]
    for action in (_refresh, _ingest, _stage):
        commands[action].add_argument(
            "--source",
            action="append",
            choices=datasets,
            help="default: the mart's datasets",
        )
    for command in (commands[_refresh], commands[_ingest]):
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--publisher", help="folder or bucket of published CSV files"
        )
        source_group.add_argument(
            "--archive", help="folder with published_files and published_lines"
        )
        command.add_argument(
            "--months", type=int, default=LoadOptions.months, help="how many"
        )
        command.add_argument(
            "--end", type=month, help="last month to load; default: this one"
        )
        command.add_argument(
            "--force", action="store_true", help="reload unchanged files too"
        )
    commands[_refresh].add_argument(
        "--guard",
        action="store_true",
        help="keep the last mart if the new one fails a check",
    )
    commands[_refresh].add_argument(
        "--gate",
        metavar="TABLES",
        help="also check each period, with this folder's plant_registry",
    )
    for name in _QUALITY_THRESHOLD_NAMES:
        option = f"--{name.replace('_', '-')}"
        threshold = getattr(Gate, name)
        commands[_refresh].add_argument(
            option, type=int, default=threshold, help="limit of the gate"
        )
    commands[_sql].add_argument(
        "query",
        help=f"SQL text, or one of {', '.join(sorted(views.load_saved_analyses()))}",
    )
    jobs = sorted(catalog.jobs())
    commands[_run].add_argument("job", choices=jobs, metavar="JOB", help="%(choices)s")
    commands[_run].add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    commands[_run].add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spillwatt").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.action(Warehouse(spark, args.warehouse), args)
    except (SpillwattError, AnalysisException) as error:
        print(f"spillwatt: {error}", file=sys.stderr)
        return 1
    return 0
