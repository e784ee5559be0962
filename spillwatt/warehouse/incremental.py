"""Update the mart incrementally, without rescanning history.

Samples are aggregated once per file period and the totals are stored. They take a few rows per
plant and month, can be summed in any order, and can be replaced when their period is revised.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillwatt.errors import MissingDataError
from spillwatt.operators import mart
from spillwatt.operators.samples import StagingSource, read_curtailment_sources
from spillwatt.sources.datasets import (
    CURTAILMENT_DATASETS,
    GENERATION,
    MART_DATASETS,
    Dataset,
)
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.sources.stored_table import StoredTable
from spillwatt.sources.tables import SCHEMAS
from spillwatt.warehouse.layout import Warehouse
from spillwatt.warehouse.marts import write_mart


class StagedBatch:
    """Complete file periods from a staging source, optionally filtered by the ``periods`` predicate."""

    def __init__(
        self,
        spark: SparkSession,
        staging: StagingSource,
        periods: Column | str = "true",
    ):
        self._spark = spark
        self._staging = staging
        self._periods = periods

    def staged(self, dataset: Dataset) -> DataFrame:
        """Return the dataset's rows for the selected periods, or an empty DataFrame if not staged."""
        df = self._staging.staged(dataset)
        if df is None:
            return create_small_dataframe(self._spark, [], SCHEMAS[dataset.table])
        return df.where(self._periods)

    def totals(self) -> DataFrame:
        """Aggregate the batch into period totals."""
        return mart.aggregate_period_totals(
            read_curtailment_sources(self), self.staged(GENERATION)
        )


def _get_totals_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("staged_totals", partition_by="file_period")


def staged_totals(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the period totals for all data staged in or merged into the warehouse.

    Each period's metadata records its source files. Only periods whose files have changed are
    re-aggregated.
    """
    staging_metadata = {
        dataset: warehouse.staging(dataset).notes() for dataset in MART_DATASETS
    }
    totals_table = _get_totals_table(warehouse)
    if (
        not any(staging_metadata[dataset] for dataset in CURTAILMENT_DATASETS)
        and not totals_table.exists()
    ):
        raise MissingDataError("no curtailment dataset is staged")
    source_files = {}
    for dataset, metadata_by_period in staging_metadata.items():
        for period, metadata in metadata_by_period.items():
            source_files.setdefault(period, {})[dataset.name] = metadata["rank"]

    processed_files = totals_table.notes()
    if stale := {
        period: files
        for period, files in source_files.items()
        if processed_files.get(period) != files
    }:
        batch = StagedBatch(
            warehouse.spark, warehouse, F.col("file_period").isin(*stale)
        )
        totals_table.publish(
            totals_table.draft(batch.totals()), replacing=stale.keys(), notes=stale
        )
    return totals_table.read()


def rebuild_from_batch(warehouse: Warehouse, batch: StagedBatch) -> int:
    """Overwrite the totals and mart from an externally staged batch; return the mart's row count."""
    totals_table = _get_totals_table(warehouse)
    draft = totals_table.draft(batch.totals())
    row_count = write_mart(warehouse, mart.build_from_period_totals(draft.rows))
    totals_table.publish(draft, notes=dict.fromkeys(totals_table.notes()))
    return row_count


def merge_batch(warehouse: Warehouse, batch: StagedBatch) -> DataFrame:
    """Merge an externally staged batch into the stored mart and return the updated mart.

    Totals are upserted by dataset and period, so the merge is idempotent and a revision supersedes
    the old version. Only months with samples in the old or new version of those periods are
    rewritten, which lets late samples update earlier months. A merged period is retained until the
    warehouse stages its own files for that period.
    """
    totals_table = _get_totals_table(warehouse)
    if warehouse.mart.exists() and not totals_table.exists():
        raise MissingDataError(
            "the mart was stored without the totals that a merge adds to"
        )
    batch_totals = batch.totals()
    totals_table.create(batch_totals.schema)
    current = totals_table.current()
    draft = totals_table.draft_upsert(batch_totals, ["file_period", "source"])
    periods = draft.partitions

    month = F.ifnull("month", F.lit(""))
    affected_months_df = (current.only(periods) + draft).rows.select(month).distinct()
    affected_months = [row[0] for row in affected_months_df.collect()]
    merged = current.without(periods) + draft
    updates = mart.build_from_period_totals(
        merged.rows.where(month.isin(affected_months))
    )

    # Publish the totals last so that a retry after a failure finds the same affected months.
    warehouse.mart.patch(updates, affected_months)
    totals_table.publish(draft, replacing=periods)
    return warehouse.mart.read()
