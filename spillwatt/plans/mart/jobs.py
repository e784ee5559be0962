"""Jobs that build, validate and publish the plant-month mart from the staged input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillwatt.operators import mart, quality
from spillwatt.plans.samples.jobs import read_samples
from spillwatt.session import materialize
from spillwatt.sources.datasets import SOLAR
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.sources.tables import Tables
from spillwatt.warehouse import marts, views
from spillwatt.warehouse.incremental import StagedBatch, merge_batch, rebuild_from_batch
from spillwatt.warehouse.layout import Warehouse

log = logging.getLogger(__name__)


def _write_input_mart(tables: Tables, root: str | None) -> tuple[Warehouse, int]:
    warehouse = Warehouse(tables.spark, root)
    mart_df = mart.build_mart(tables)
    if root is None:
        # A temporary warehouse never receives incremental merges, so skip the period totals.
        return warehouse, marts.write_mart(warehouse, mart_df)
    return warehouse, rebuild_from_batch(warehouse, StagedBatch(tables.spark, tables))


def build_warehouse_with_mart(tables: Tables, root: str | None) -> Warehouse:
    """Open a warehouse and rebuild its mart from the input tables."""
    return _write_input_mart(tables, root)[0]


def plant_monthly(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the mart of energy and curtailment rate by plant, source and month."""
    return build_warehouse_with_mart(Tables(spark, data_dir), warehouse).mart.read()


def mart_write(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the mart and return the number of rows written."""
    _, rows_written = _write_input_mart(Tables(spark, data_dir), warehouse)
    return create_small_dataframe(
        spark, [{"rows_written": rows_written}], "rows_written bigint"
    )


def optional_generation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the mart using only the staged solar curtailment table."""
    return build_warehouse_with_mart(
        Tables(spark, data_dir, only=[SOLAR.table]), warehouse
    ).mart.read()


def curtailment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded energy totals and descriptive attributes for each mart row."""
    return mart.aggregate_curtailment(read_samples(spark, data_dir))


def curtailment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy totals and the curtailed share of potential generation per plant-month."""
    return mart.build_plant_monthly(read_samples(spark, data_dir))


def generation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metered generation by plant and month for all technologies."""
    return mart.build_generation_monthly(Tables(spark, data_dir)["generation_hourly"])


def attach_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant-month's observed output and metered generation (null if unmatched)."""
    metered_df = mart.aggregate_generation(Tables(spark, data_dir)["generation_hourly"])
    joined_df = mart.attach_generation(curtailment_rate(spark, data_dir), metered_df)
    return joined_df.select(*mart.KEYS, "gen_observed_mwh", "generation_mwh")


def mart_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    new_from: str = "2026-03",
) -> DataFrame:
    """Build the mart for periods before ``new_from``, merge the rest and classify the changes."""
    store = Warehouse(spark, warehouse)
    tables = Tables(spark, data_dir)
    is_new = F.col("file_period") >= new_from
    rebuild_from_batch(store, StagedBatch(spark, tables, ~is_new))
    before_df = store.mart.read()
    after_df = merge_batch(store, StagedBatch(spark, tables, is_new))
    return mart.classify_changes(after_df, before_df)


def guarded_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_until: str = "2026-01",
) -> DataFrame:
    """Attempt to publish the mart for periods through ``first_until``, then for all periods.

    Returns one row per attempt with its failed checks and the resulting live mart metrics.
    """
    store = Warehouse(spark, warehouse)
    tables = Tables(spark, data_dir)
    totals_df = materialize(StagedBatch(spark, tables).totals())
    attempts = []
    for batch_df in (totals_df.where(F.col("file_period") <= first_until), totals_df):
        candidate = marts.write_checked_mart(
            store, mart.build_from_period_totals(batch_df)
        )
        if candidate.verdict.failed:
            log.error("attempt %d: %s", len(attempts) + 1, candidate.verdict)
        attempts.append(
            {
                "attempt": len(attempts) + 1,
                "candidate_rows": candidate.rows.count(),
                "failed_checks": candidate.verdict.failed,
                "published": candidate.published,
                **marts.get_live_metrics(store),
            }
        )
    return create_small_dataframe(
        spark,
        attempts,
        """attempt int, candidate_rows bigint, failed_checks array<string>, published boolean,
           live_rows bigint, live_curtailed_mwh double""",
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the mart and return the results of all six data quality checks.

    Failures are logged as a single error, or raised as a single exception if ``strict`` is set.
    """
    check_results = quality.run_checks(plant_monthly(spark, data_dir, warehouse))
    if strict:
        check_results.require()
    log.log(
        logging.ERROR if check_results.failed else logging.INFO,
        "quality gate: %s",
        check_results,
    )
    return check_results.as_frame(spark)


def _run_check(spark: SparkSession, data_dir: str, check: quality.Check) -> DataFrame:
    return quality.evaluate_checks(curtailment_rate(spark, data_dir), [check])


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the computed mart has at least one row."""
    return _run_check(spark, data_dir, quality.NON_EMPTY)


def check_rate_in_0_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all rates are between 0 and 1; negative generation can yield a rate above 1."""
    return _run_check(spark, data_dir, quality.RATE_IN_RANGE)


def check_curtailed_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no row in the computed mart has negative curtailed energy."""
    return _run_check(spark, data_dir, quality.ENERGY_NOT_NEGATIVE)


def check_id_ons_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every row in the computed mart has a plant ID."""
    return _run_check(spark, data_dir, quality.ID_PRESENT)


def check_month_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every month in the computed mart is formatted as ``YYYY-MM``."""
    return _run_check(spark, data_dir, quality.MONTH_FORMAT)


def check_source_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every source in the computed mart is wind or solar."""
    return _run_check(spark, data_dir, quality.SOURCE_VALID)


def sql_views(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    sql: str | None = None,
) -> DataFrame:
    """Write the mart, register it and the staged datasets as views, and run ``sql``.

    Defaults to the saved query for energy lost per restricted half hour in each subsystem.
    """
    tables = Tables(spark, data_dir)
    views.register_tables(build_warehouse_with_mart(tables, warehouse))
    views.register_staging(spark, tables)
    return spark.sql(sql or views.load_saved_analyses()["energy_lost_per_restriction"])
