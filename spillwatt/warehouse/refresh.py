"""End-to-end refresh: land and stage files, build and validate the mart, and write the report."""

import logging
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row

from spillwatt.errors import MissingDataError, QualityError
from spillwatt.operators import provenance
from spillwatt.operators.mart import build_from_period_totals
from spillwatt.sources.publishers import Publisher
from spillwatt.warehouse import marts
from spillwatt.warehouse.gate import Gate
from spillwatt.warehouse.incremental import staged_totals
from spillwatt.warehouse.landing import (
    LoadOptions,
    ProgressCallback,
    land_files,
    log_progress,
)
from spillwatt.warehouse.layout import Warehouse
from spillwatt.warehouse.staging import stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh: file counts per dataset, plus the mart and report if produced.

    ``periods`` holds the quality gate results, if a gate was used. ``failures`` lists all failures.
    """

    tally: DataFrame
    mart: marts.MartWriteResult | None
    report: DataFrame | None
    periods: list[Row]
    failures: list[str]

    @property
    def succeeded(self) -> bool:
        """Whether every check passed."""
        return not self.failures

    def require(self) -> None:
        """Raise a single ``QualityError`` listing all failures, if there are any."""
        if self.failures:
            raise QualityError("; ".join(self.failures))


def load(
    warehouse: Warehouse,
    publisher: Publisher,
    options: LoadOptions,
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Land and stage files, then return file counts by status for each dataset."""
    landed = land_files(warehouse, publisher, options, progress=progress)
    return provenance.tally(landed, stage(warehouse, options, progress))


def refresh(
    warehouse: Warehouse,
    publisher: Publisher,
    options: LoadOptions,
    guard: bool = False,
    progress: ProgressCallback = log_progress,
    gate: Gate | None = None,
) -> RefreshResult:
    """Bring a warehouse up to date. Call again to resume an interrupted run.

    ``options`` limits only what is loaded; the mart always covers all staged data. If a check fails,
    the previous report is kept, and with ``guard`` so is the previous mart. Staging is never rolled
    back.

    Passing a ``gate`` implies ``guard`` and also validates every staged period. With a gate, data
    errors that prevent building the mart are recorded as failures instead of being raised.
    """
    file_counts = load(warehouse, publisher, options, progress)
    period_results = sorted(gate.periods(warehouse).collect()) if gate else []
    failures = [
        f"{period.dataset} {period.file_period} failed {', '.join(period.failed_checks)}"
        for period in period_results
        if period.failed_checks
    ]
    mart_result = report = None
    try:
        totals = staged_totals(warehouse)
    except (MissingDataError, PySparkException) as error:
        if not gate or not _is_data_error(error):
            raise
        failures.append(f"no mart can be built: {str(error).splitlines()[0]}")
    else:
        mart_df = build_from_period_totals(totals)
        enforce_checks = guard or gate is not None
        mart_result = marts.write_checked_mart(
            warehouse, mart_df, enforce_checks, withhold=bool(failures)
        )
        failures += [str(mart_result.verdict)] if mart_result.verdict.failed else []
        report = None if failures else marts.write_report(warehouse, totals)
    if failures:
        log.error("the refresh failed: %s", "; ".join(failures))
    return RefreshResult(file_counts, mart_result, report, period_results, failures)


def _is_data_error(error: MissingDataError | PySparkException) -> bool:
    """Return whether the cause is missing staged data or an invalid value, e.g. a bad timestamp."""
    return isinstance(error, MissingDataError) or "USER_RAISED_EXCEPTION" in str(error)
