"""Inspect warehouse contents: staged rows, quarantined files and the state of each period."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.operators.joins import get_latest_per_key
from spillwatt.sources.datasets import MART_DATASETS, Dataset
from spillwatt.sources.delimited import stored_name
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

_REJECTION_SCHEMA = """
    dataset string, file_period string, file_id bigint, missing_columns array<string>,
    sha256 string, bytes bigint, path string, rank array<bigint>"""


def list_quarantined_files(warehouse: Warehouse) -> DataFrame:
    """Return every file ever rejected, with its missing columns and quarantine path."""
    metadata_glob = f"{warehouse.root}/quarantine/*/*/*.json"
    if warehouse.storage.last_name(metadata_glob) is None:
        return create_small_dataframe(warehouse.spark, [], _REJECTION_SCHEMA)
    return warehouse.spark.read.json(metadata_glob, _REJECTION_SCHEMA, mode="FAILFAST")


def count_staged_rows(
    warehouse: Warehouse, datasets: Sequence[Dataset] = MART_DATASETS
) -> DataFrame:
    """Count ``staged_rows`` and distinct ``plants`` for each non-empty dataset and period."""
    plant_ids = create_small_dataframe(
        warehouse.spark, [], "dataset string, file_period string, id_ons string"
    )
    for dataset in datasets:
        if (staged := warehouse.staged(dataset)) is not None:
            plant_ids = plant_ids.union(
                staged.select(F.lit(dataset.name), "file_period", "id_ons")
            )
    return plant_ids.groupBy("dataset", "file_period").agg(
        F.expr("count(*) AS staged_rows"), F.expr("count(DISTINCT id_ons) AS plants")
    )


def get_period_states(
    warehouse: Warehouse, datasets: Sequence[Dataset] = MART_DATASETS
) -> DataFrame:
    """Return each landed period's load count, latest hash and quarantine status, and row count."""
    keys = ["dataset", "file_period"]
    records = warehouse.manifest.records().selectExpr(
        "source AS dataset", "period AS file_period", "line_no", "sha256"
    )
    latest_records = get_latest_per_key(
        records, keys, ["line_no"], F.expr("count(*) AS manifest_records")
    )
    # A landed file's rank is the line number of its manifest record.
    rejected = list_quarantined_files(warehouse).selectExpr(
        "rank[0] AS line_no", "true AS rejected"
    )
    return (
        latest_records.join(rejected, "line_no", "left")
        .join(count_staged_rows(warehouse, datasets), keys, "left")
        .selectExpr(
            *keys,
            "manifest_records",
            "sha256",
            "rejected IS NOT NULL AS quarantined",
            "coalesce(staged_rows, 0) AS staged_rows",
        )
    )


def unpivot_staged_data(warehouse: Warehouse, datasets: Sequence[Dataset]) -> DataFrame:
    """Unpivot staged data to ``dataset``, ``file_period``, ``column_name`` and ``value``.

    Each dataset's columns come from its non-empty staged files and use the original header names.
    """
    unpivoted = create_small_dataframe(
        warehouse.spark,
        [],
        "dataset string, file_period string, column_name string, value string",
    )
    for dataset in datasets:
        table = warehouse.staging(dataset)
        file_metadata = [
            entry for entry in table.notes().values() if entry["staged_rows"]
        ]
        if not file_metadata:
            log.warning("%s is missing: it has no staged rows", dataset.name)
            continue
        columns = sorted({name for entry in file_metadata for name in entry["columns"]})
        exploded = table.read().select(
            "file_period", F.posexplode(F.array(*map(stored_name, columns)))
        )
        unpivoted = unpivoted.union(
            exploded.select(
                F.lit(dataset.name), "file_period", F.get(F.lit(columns), "pos"), "col"
            )
        )
    return unpivoted
