"""Write the plant-month mart, with optional quality checks, and its report."""

import json
import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.numeric import exact_sum
from spillwatt.operators import mart, quality, report
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.sources.stored_table import Snapshot
from spillwatt.warehouse.layout import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MartWriteResult:
    """The written mart, its quality check results, and whether it was published."""

    rows: DataFrame
    verdict: quality.CheckResults
    published: bool


def _draft(warehouse: Warehouse, df: DataFrame) -> Snapshot:
    return warehouse.mart.draft(df.orderBy(F.desc("curtailed_mwh"), *mart.KEYS))


def write_mart(warehouse: Warehouse, df: DataFrame) -> int:
    """Overwrite the mart, sorted by curtailed energy descending, and return the row count."""
    draft = _draft(warehouse, df)
    warehouse.mart.publish(draft)
    row_count = draft.rows.count()
    log.info("the mart has %d rows", row_count)
    return row_count


def write_checked_mart(
    warehouse: Warehouse,
    df: DataFrame,
    enforce_checks: bool = True,
    withhold: bool = False,
) -> MartWriteResult:
    """Write a mart and run quality checks before publishing it (write-audit-publish).

    With ``enforce_checks``, a failing mart is not published and readers keep the last good version.
    With ``withhold``, the mart is not published regardless of the check results.
    """
    draft = _draft(warehouse, df)
    check_results = quality.run_checks(draft.rows)
    should_publish = not withhold and not (enforce_checks and check_results.failed)
    if should_publish:
        warehouse.mart.publish(draft)
    log.info("the new mart is %s", "published" if should_publish else "withheld")
    return MartWriteResult(draft.rows, check_results, should_publish)


def get_live_metrics(warehouse: Warehouse) -> dict:
    """Return the published mart's ``live_rows`` and ``live_curtailed_mwh``, or ``{}`` if absent."""
    if not warehouse.mart.exists():
        return {}
    total_curtailed = exact_sum("curtailed_mwh").alias("live_curtailed_mwh")
    return (
        warehouse.mart.read()
        .agg(F.expr("count(*) AS live_rows"), total_curtailed)
        .first()
        .asDict()
    )


def write_report(
    warehouse: Warehouse, losses: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Overwrite the JSON report for the stored mart and return it as a single-row DataFrame.

    ``losses`` supplies the restriction reasons and can be samples with energy or period totals.
    """
    report_df = report.document(warehouse.mart.read(), losses, now or datetime.now())
    report_dict = report_df.collect()[0].asDict(recursive=True)
    report_json = json.dumps(report_dict, ensure_ascii=False, indent=2)
    warehouse.storage.write_text(
        warehouse.report_path, f"{report_json}\n", replace=True
    )
    return create_small_dataframe(warehouse.spark, [report_dict], report_df.schema)
