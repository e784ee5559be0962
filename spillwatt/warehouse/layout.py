"""Warehouse directory layout.

::

    raw/<dataset>/<period>/<sha256>.csv   landed files; the manifest identifies the current version
    manifest/*.jsonl                      provenance log
    staging/<dataset>/                    string columns in Parquet, partitioned by file_period
    quarantine/<dataset>/<period>/        rejected files, with metadata listing missing columns
    tables/<name>/                        marts, facts and dimensions
    exports/<name>/                       JSON documents; current.json points to the latest export
    checkpoints/<name>/                   streaming checkpoints
    report.json                           dashboard report
"""

import json
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from spillwatt.session import create_scratch_dir
from spillwatt.sources.datasets import Dataset
from spillwatt.sources.manifest import Manifest
from spillwatt.sources.patched_table import PatchedTable
from spillwatt.sources.storage import Storage
from spillwatt.sources.stored_table import StoredTable
from spillwatt.sources.tables import get_staging_table

MART_TABLE = "mart_plant_monthly"


class Warehouse:
    """A warehouse at ``root``, defaulting to an application-scoped scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.storage = Storage(spark)
        self.root = self.storage.qualified(
            str(root or create_scratch_dir(spark, "warehouse"))
        )
        self.manifest = Manifest(spark, f"{self.root}/manifest")
        self.report_path = f"{self.root}/report.json"

    def period_folder(self, layer: str, dataset: str, period: str) -> str:
        """Return the directory for a period's files in the ``raw`` or ``quarantine`` layer."""
        # Periods can come from input data, so escape each to a single directory within the layer.
        escaped = quote(period, safe="").replace(".", "%2E").replace("_", "%5F") or "%"
        return f"{self.root}/{layer}/{dataset}/{escaped}"

    def staging(self, dataset: Dataset) -> StoredTable:
        """Return a dataset's staging table."""
        return get_staging_table(self.spark, self.root, dataset)

    def staged(self, dataset: Dataset) -> DataFrame | None:
        """Read all staged periods of a dataset, or return ``None`` if it was never staged."""
        table = self.staging(dataset)
        # Spark reads an empty partition value back as null.
        return table.read().fillna("", "file_period") if table.exists() else None

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a mart, fact or dimension table. ``partition_by`` is only needed for writes."""
        if name == MART_TABLE:
            return self.mart
        return StoredTable(self.spark, f"{self.root}/tables/{name}", partition_by)

    def table_names(self) -> list[str]:
        """List the published mart, fact and dimension tables."""
        names = self.storage.names(f"{self.root}/tables/*")
        return [name for name in names if self.table(name).exists()]

    def superseded(self) -> list[str]:
        """List the staging and table data directories that no longer contain current rows."""
        return [
            path
            for layer in ("staging", "tables")
            for name in self.storage.names(f"{self.root}/{layer}/*")
            for path in StoredTable(
                self.spark, f"{self.root}/{layer}/{name}"
            ).superseded()
        ]

    @property
    def mart(self) -> PatchedTable:
        """The plant-month mart, which supports overwriting individual months."""
        return PatchedTable(self.spark, f"{self.root}/tables/{MART_TABLE}", "month")

    def export(self, name: str, documents: DataFrame) -> DataFrame:
        """Write the documents as JSON Lines, superseding the last export, and read them back."""
        export_dir = f"{self.root}/exports/{name}/{uuid.uuid4().hex}"
        documents.write.json(export_dir, ignoreNullFields=False)
        pointer_path = f"{self.root}/exports/{name}/current.json"
        self.storage.write_text(
            pointer_path, json.dumps({"folder": export_dir}), replace=True
        )
        return self.spark.read.json(export_dir, documents.schema, mode="FAILFAST")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint directory for a streaming job."""
        return f"{self.root}/checkpoints/{stream_name}"
