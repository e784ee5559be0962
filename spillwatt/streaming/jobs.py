"""Streaming jobs over the input tables.

Each job processes all available data and returns the stored result. When rerun with the same
``warehouse``, it resumes from its checkpoint and reads only newly added files.
"""

from pyspark.sql import DataFrame, SparkSession

from spillwatt.operators.samples import read_curtailment_samples
from spillwatt.sources.archive import Archive
from spillwatt.sources.tables import StreamingTableReader, Tables
from spillwatt.streaming import arrivals, readings, totals
from spillwatt.warehouse.layout import Warehouse


def _read_sample_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_curtailment_samples(StreamingTableReader(spark, data_dir))


def stream_file_arrivals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Replay archived files through an inbox into staging and return a summary per period."""
    store = Warehouse(spark, warehouse)
    inbox = f"{store.root}/inbox"
    arrivals.replay_archive(Archive.of(Tables(spark, data_dir)), inbox)
    return arrivals.build_file_arrival_pipeline(inbox, store).catch_up()


def stream_plant_monthly(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally update the plant-month curtailment table from the sample stream."""
    return totals.plant_months(
        _read_sample_stream(spark, data_dir), Warehouse(spark, warehouse)
    ).catch_up()


def stream_subsystem_windows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Monitor each subsystem's curtailment over sliding three-hour windows."""
    pipeline = totals.subsystem_windows(
        _read_sample_stream(spark, data_dir), Warehouse(spark, warehouse)
    )
    return pipeline.catch_up()


def stream_distinct_samples(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate the sample stream so redelivered readings are stored only once."""
    pipeline = readings.distinct_readings(
        _read_sample_stream(spark, data_dir), Warehouse(spark, warehouse)
    )
    return pipeline.catch_up()


def stream_restriction_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    limit_mwh: float = 100,
) -> DataFrame:
    """Emit one alert per plant and day when cumulative curtailed energy reaches ``limit_mwh``."""
    store = Warehouse(spark, warehouse)
    return readings.restriction_alerts(
        _read_sample_stream(spark, data_dir), store, limit_mwh
    ).catch_up()


def stream_generation_match(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile the half-hourly and hourly streams by plant and hour to detect metering errors."""
    generation_df = StreamingTableReader(spark, data_dir)["generation_hourly"]
    store = Warehouse(spark, warehouse)
    return readings.build_generation_match_pipeline(
        _read_sample_stream(spark, data_dir), generation_df, store
    ).catch_up()
