"""Jobs that load the archive of published files into a warehouse.

The archive records when each version was published, so a job can replay history: first load the
files published before a ``cutoff`` date, then load the full archive.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spillwatt.errors import MissingDataError
from spillwatt.operators import audits, provenance
from spillwatt.operators.joins import union_by_name
from spillwatt.plans.registers.jobs import read_plants
from spillwatt.sources import datasets
from spillwatt.sources.archive import Archive
from spillwatt.sources.datasets import (
    CAPACITY_FACTOR,
    CURTAILMENT_COLUMNS,
    MART_DATASETS,
    WIND,
)
from spillwatt.sources.frames import create_small_dataframe, select_string_columns
from spillwatt.sources.tables import Tables
from spillwatt.warehouse import inventory, lineage, marts, staging
from spillwatt.warehouse import refresh as runs
from spillwatt.warehouse.gate import Gate
from spillwatt.warehouse.landing import LoadOptions, land_files
from spillwatt.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

# Defaults: the 12 months ending with Q1 2026, and the day after that quarter closed.
DEFAULT_LOAD_OPTIONS = LoadOptions(months=12, end="2026-03")
CUTOFF = date(2026, 4, 1)

FILE_COLUMNS = (
    *CURTAILMENT_COLUMNS,
    "cod_origemrestricao",
    "dsc_restricao",
    "nom_tipousina",
)


def _open_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive.of(Tables(spark, data_dir))


def refresh_as_of(
    store: Warehouse, archive: Archive, options: LoadOptions, cutoff: date
) -> None:
    """Replay the refresh as of ``cutoff``. Missing data is only logged; later runs may succeed."""
    try:
        runs.refresh(store, archive.before(cutoff), options)
    except MissingDataError as error:
        log.error("the refresh as of %s failed: %s", cutoff, error)


def refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> DataFrame:
    """Run the full load and return the mart. A failed check is logged and blocks the report."""
    return runs.refresh(
        Warehouse(spark, warehouse), _open_archive(spark, data_dir), options
    ).mart.rows


def refresh_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Refresh as of ``cutoff``, incrementally load new and revised files, and return the mart."""
    store = Warehouse(spark, warehouse)
    archive = _open_archive(spark, data_dir)
    refresh_as_of(store, archive, options, cutoff)
    return runs.refresh(store, archive, options).mart.rows


def mart_lineage(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Refresh as of ``cutoff``, then with all files, and trace mart rows to their source files."""
    store = Warehouse(spark, warehouse)
    refresh_incremental(spark, data_dir, store.root, options, cutoff)
    return lineage.build_mart_lineage(store)


def release_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    cutoff: date = CUTOFF,
    floor_pct: int = Gate.floor_pct,
    nulls_pct: int = Gate.nulls_pct,
    unresolved_pct: int = Gate.unresolved_pct,
) -> DataFrame:
    """Run two refreshes with a quality gate: one as of ``cutoff``, then one with all files.

    Returns each run's staged periods with their failed checks, whether the run was published, and
    the live mart's metrics after the run.
    """
    store = Warehouse(spark, warehouse)
    archive = _open_archive(spark, data_dir)
    gate = Gate(read_plants(spark, data_dir), floor_pct, nulls_pct, unresolved_pct)
    period_results = []
    for run_no, snapshot in enumerate([archive.before(cutoff), archive], 1):
        run = runs.refresh(store, snapshot, options, gate=gate)
        run_summary = {
            "run_no": run_no,
            "published": run.succeeded,
            **marts.get_live_metrics(store),
        }
        period_results += [period.asDict() | run_summary for period in run.periods]
    return create_small_dataframe(
        spark,
        period_results,
        """run_no int, dataset string, file_period string, row_count bigint, missing_ids bigint,
           bad_times bigint, bad_numbers bigint, unresolved_rows bigint,
           failed_checks array<string>, published boolean, live_rows bigint,
           live_curtailed_mwh double""",
    )


def refresh_forced_selection(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    cutoff: date = CUTOFF,
    source: str = WIND.name,
) -> DataFrame:
    """Refresh as of ``cutoff``, force-reload recent months of ``source``; return period states."""
    forced_options = LoadOptions(sources=[source], end=options.end, force=True)
    store = Warehouse(spark, warehouse)
    archive = _open_archive(spark, data_dir)
    refresh_as_of(store, archive, options, cutoff)
    runs.refresh(store, archive, forced_options)
    return inventory.get_period_states(store).drop("quarantined")


def ingest_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> DataFrame:
    """Land each expected period's file and return its status and fingerprint."""
    landed = land_files(
        Warehouse(spark, warehouse), _open_archive(spark, data_dir), options
    )
    return landed.select(
        "dataset", "file_period", "status", "url", "sha256", "bytes", "rows"
    )


def manifest_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> DataFrame:
    """Land the expected files and return the updated manifest, excluding fetch timestamps."""
    store = Warehouse(spark, warehouse)
    land_files(store, _open_archive(spark, data_dir), options)
    records = store.manifest.records()
    return records.select(
        "source", "period", "url", "sha256", "bytes", "rows", "status"
    )


def load_tally(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> DataFrame:
    """Land the expected files and count landed, skipped and absent files per dataset."""
    landed = land_files(
        Warehouse(spark, warehouse), _open_archive(spark, data_dir), options
    )
    return provenance.tally(landed).drop("staged", "quarantined")


def run_tally(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Summarise three runs: a load as of ``cutoff``, an incremental load and a no-op rerun."""
    store = Warehouse(spark, warehouse)
    archive = _open_archive(spark, data_dir)
    run_summaries = [
        runs.load(store, snapshot, options).selectExpr(f"{run_no} AS run_no", "*")
        for run_no, snapshot in enumerate([archive.before(cutoff), archive, archive], 1)
    ]
    return union_by_name(run_summaries)


def _backfill(store: Warehouse, archive: Archive) -> DataFrame:
    """Land and stage all published periods of the mart's datasets."""
    options = LoadOptions()
    land_files(store, archive, options, wanted=archive.periods(options.datasets))
    return staging.stage(store, options)


def stage_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill all published periods and return each file's status (staged or quarantined)."""
    return _backfill(Warehouse(spark, warehouse), _open_archive(spark, data_dir))


def stage_tally(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill all published periods and count staged and quarantined files per dataset."""
    all_datasets = datasets.describe_datasets(spark, MART_DATASETS).selectExpr(
        "dataset", "'none' AS status"
    )
    status_counts = provenance.tally(
        all_datasets, stage_files(spark, data_dir, warehouse)
    )
    return status_counts.select("dataset", "staged", "quarantined")


def stage_write(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill all published periods and count the rows read back from each staged period."""
    store = Warehouse(spark, warehouse)
    _backfill(store, _open_archive(spark, data_dir))
    return inventory.count_staged_rows(store).drop("plants")


def quarantine(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill all published periods and list the quarantined files with their missing columns."""
    store = Warehouse(spark, warehouse)
    _backfill(store, _open_archive(spark, data_dir))
    return inventory.list_quarantined_files(store).drop("path", "rank")


def staged_scan(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill all published periods and profile each dataset's columns across them."""
    store = Warehouse(spark, warehouse)
    _backfill(store, _open_archive(spark, data_dir))
    return audits.profile_columns(inventory.unpivot_staged_data(store, MART_DATASETS))


def stage_annual_dataset(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    dataset: datasets.Dataset = CAPACITY_FACTOR,
) -> DataFrame:
    """Load a dataset using only its ``Dataset`` definition and return its required columns."""
    store = Warehouse(spark, warehouse)
    runs.load(
        store, _open_archive(spark, data_dir), replace(options, sources=[dataset])
    )
    staged = store.staged(dataset)
    if staged is None:
        staged = create_small_dataframe(spark, [], "file_period string")
    return select_string_columns(staged, ["file_period", *dataset.required_columns])


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid file version using its own header, dropping blank and malformed lines."""
    return _open_archive(spark, data_dir).read_as_files(MART_DATASETS, FILE_COLUMNS)


def header_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file version's header, listing missing required columns and extra columns."""
    return (
        _open_archive(spark, data_dir)
        .headers(MART_DATASETS)
        .select(
            "file_id",
            "dataset",
            "file_period",
            "missing_columns",
            "extra_columns",
            "valid",
        )
    )


def file_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash, size and newline count of every file version."""
    fingerprints = _open_archive(spark, data_dir).fingerprints()
    return fingerprints.select(
        "file_id", "dataset", "file_period", "sha256", "bytes", "rows"
    )


def absent_periods(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[datasets.Dataset | str] = (*MART_DATASETS, CAPACITY_FACTOR),
    months: int = DEFAULT_LOAD_OPTIONS.months,
    end: str = DEFAULT_LOAD_OPTIONS.end,
) -> DataFrame:
    """List the files expected in the load window that have not been published."""
    load_window = datasets.list_trailing_months(end, months)
    expected = datasets.list_expected_files(
        spark, datasets.resolve_datasets(sources), load_window
    )
    published = Tables(spark, data_dir)["published_files"]
    return expected.join(published, ["dataset", "file_period"], "left_anti")
