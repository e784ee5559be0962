"""Trace each mart row back to its published source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.numeric import exact_sum
from spillwatt.operators import mart
from spillwatt.operators.joins import join_null_safe
from spillwatt.sources.datasets import MART_DATASETS
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.warehouse.incremental import staged_totals
from spillwatt.warehouse.layout import Warehouse


def _get_staged_versions(warehouse: Warehouse) -> DataFrame:
    """Return each staged period's source file, marked ``stale`` if the latest landed hash differs."""
    # A landed file's rank is the line number of its manifest record.
    staged_files = [
        metadata | {"source": dataset.source, "line_no": metadata["rank"][0]}
        for dataset in MART_DATASETS
        for metadata in warehouse.staging(dataset).notes().values()
    ]
    records = warehouse.manifest.records().selectExpr(
        "line_no",
        "url",
        "sha256",
        "sha256 <> max_by(sha256, line_no) OVER (PARTITION BY source, period) AS stale",
    )
    schema = "dataset string, file_period string, source string, line_no bigint"
    return create_small_dataframe(warehouse.spark, staged_files, schema).join(
        records, "line_no"
    )


def build_mart_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the sample count and energy that each staged file contributes to each mart row.

    Energy is curtailed energy for curtailment files and metered generation for generation files.
    Lineage is computed from the stored period totals to avoid scanning samples.
    """
    contributions = (
        staged_totals(warehouse)
        .groupBy(*mart.KEYS, "file_period")
        .agg(
            F.sum("samples").alias("samples"),
            exact_sum(F.coalesce("curtailed_mwh", "generation_mwh")).alias(
                "energy_mwh"
            ),
        )
    )
    contributions = join_null_safe(
        contributions,
        _get_staged_versions(warehouse),
        ["source", "file_period"],
        "inner",
    )
    mart_keys = warehouse.mart.read().select(*mart.KEYS)
    return (
        join_null_safe(
            mart_keys,
            contributions.withColumnRenamed("source", "own"),
            ["id_ons", "month"],
            "inner",
        )
        .where("ifnull(own = source, month IS NOT NULL)")
        .select(
            *mart.KEYS,
            "dataset",
            "file_period",
            "url",
            "sha256",
            "samples",
            "energy_mwh",
            "stale"
        )
    )
