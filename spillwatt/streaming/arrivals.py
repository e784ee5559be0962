"""Update staging tables as published files arrive in an inbox, possibly out of order.

Spark's file source does not detect empty files or in-place overwrites, and cannot tell when an
upload is complete. The stream therefore reads notifications: each completed upload is recorded as a
JSON line in ``<inbox>/notices/`` that follows :data:`NOTIFICATION_SCHEMA`.
A dataset must be ingested either by this stream or by batch loads, not both.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spillwatt.session import materialize
from spillwatt.sources.archive import Archive
from spillwatt.sources.datasets import MART_DATASETS, Dataset
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.sources.storage import Storage
from spillwatt.sources.tables import MAX_FILE_AGE
from spillwatt.streaming.sinks import StreamPipeline
from spillwatt.warehouse import inventory, staging
from spillwatt.warehouse.layout import Warehouse

NOTIFICATION_SCHEMA = """
    file_id bigint, dataset string, file_period string, published_at timestamp_ntz, path string,
    lines bigint"""
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
_ARRIVAL_SCHEMA = "file_id bigint, dataset string, file_period string, rank array<bigint>, valid boolean"


def replay_archive(archive: Archive, inbox: str) -> None:
    """Simulate the publisher by delivering archived files that have no notification in the inbox."""
    pending_df = archive.files
    if Storage(archive.spark).exists(f"{inbox}/notices"):
        notified_df = archive.spark.read.json(f"{inbox}/notices", "file_id bigint")
        pending_df = materialize(pending_df.join(notified_df, "file_id", "left_anti"))
        if pending_df.isEmpty():
            return
    exported_df = archive.export(pending_df, f"{inbox}/files/{uuid.uuid4().hex}")
    writer = exported_df.select(
        *StructType.fromDDL(NOTIFICATION_SCHEMA).names
    ).write.mode("append")
    writer.option("timestampNTZFormat", _TIME_FORMAT).json(f"{inbox}/notices")


def build_file_arrival_pipeline(
    inbox: str,
    warehouse: Warehouse,
    datasets: Sequence[Dataset] = MART_DATASETS,
    notification_files_per_batch: int = 256,
) -> StreamPipeline:
    """Build a pipeline that stages valid files and quarantines invalid ones.

    A valid file is skipped if a later version is already staged. The result has one row per dataset
    and period, with its version counts, staged file ID and row count.
    """
    datasets_by_name = {dataset.name: dataset for dataset in datasets}
    notifications_df = warehouse.spark.readStream.options(
        maxFilesPerTrigger=notification_files_per_batch,
        maxFileAge=MAX_FILE_AGE,
        timestampNTZFormat=_TIME_FORMAT,
        mode="FAILFAST",
    ).json(f"{inbox}/notices", NOTIFICATION_SCHEMA)
    epoch_seconds_sql = (
        "CAST(published_at - TIMESTAMP_NTZ'1970-01-01' AS DECIMAL(18,6))"
    )
    ranked_df = notifications_df.where(
        F.col("dataset").isin(*datasets_by_name)
    ).selectExpr("*", f"array(bigint({epoch_seconds_sql} * 1000000), file_id) AS rank")
    arrival_log = warehouse.table("file_arrivals")
    arrival_log.create(StructType.fromDDL(_ARRIVAL_SCHEMA))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        files_by_id = {
            notification.file_id: staging.RawFile(
                datasets_by_name[notification.dataset],
                notification.file_period,
                warehouse.storage.qualified(notification.path)
                + "/" * notification.path.endswith("/"),
                notification.lines,
                notification.rank,
                notification.file_id,
            )
            for notification in batch_df.collect()
        }
        inspected = staging.inspect_headers(warehouse, list(files_by_id.values()))
        rejected = [entry for entry in inspected if not entry.header.valid]
        staging.stage_or_quarantine(
            warehouse, rejected + _select_superseding_files(warehouse, inspected)
        )
        arrivals = [
            file.outcome("arrived", valid=header.valid) for file, header in inspected
        ]
        arrival_log.upsert(
            create_small_dataframe(warehouse.spark, arrivals, _ARRIVAL_SCHEMA),
            ["file_id"],
        )

    checkpoint = warehouse.checkpoint("file_arrivals")
    return StreamPipeline(
        ranked_df,
        process_batch,
        checkpoint,
        lambda: _periods(arrival_log.read(), warehouse, datasets),
    )


def _select_superseding_files(
    warehouse: Warehouse, inspected: list[staging.InspectedFile]
) -> list[staging.InspectedFile]:
    """Return the latest valid file per dataset and period, if newer than any staged version."""
    valid_files = [entry for entry in inspected if entry.header.valid]
    datasets = {entry.file.dataset for entry in valid_files}
    staged_metadata = {
        dataset: warehouse.staging(dataset).notes() for dataset in datasets
    }
    latest_files = {}
    for entry in sorted(valid_files, key=lambda entry: entry.file.rank):
        staged_version = staged_metadata[entry.file.dataset].get(entry.file.period)
        if staged_version is None or entry.file.rank > staged_version["rank"]:
            latest_files[entry.file.dataset, entry.file.period] = entry
    return list(latest_files.values())


def _periods(
    arrivals_df: DataFrame, warehouse: Warehouse, datasets: Sequence[Dataset]
) -> DataFrame:
    keys = ["dataset", "file_period"]
    versions_df = arrivals_df.groupBy(*keys).agg(
        F.expr("count(*) AS versions"),
        F.expr("count_if(NOT valid) AS quarantined_versions"),
        F.expr("max_by(file_id, rank) FILTER (WHERE valid) AS staged_file_id"),
    )
    counts_df = inventory.count_staged_rows(warehouse, datasets)
    return versions_df.join(counts_df, keys, "left").fillna(
        0, ["staged_rows", "plants"]
    )
