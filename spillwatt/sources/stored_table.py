"""Parquet tables with atomic commits, following the write-audit-publish pattern.

A static overwrite deletes the old rows before the new ones exist, and a dynamic partition overwrite
cannot empty a partition. Instead, every write goes to a new folder, and a small versioned pointer
file lists the active folders::

    <table>/write=<id>/[<column>=<value>/]part-*.parquet
    <table>/_published/000000007.json

Files are immutable. A failed run leaves the table unchanged, and previously read DataFrames remain
valid. A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spillwatt.errors import MissingDataError
from spillwatt.operators.joins import join_null_safe
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.sources.storage import Storage

# The folder name that Spark gives to a null or empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition values as strings. "" represents null, or the only partition of an unpartitioned table.
Partitions = Collection[str]


def _parse_partition_value(folder: str) -> str:
    value = folder.partition("/")[2].partition("=")[2]
    return "" if value == _EMPTY_PARTITION else unquote(value)


@dataclass(frozen=True)
class Snapshot:
    """A set of a table's data folders, published or not, and their merged schema."""

    spark: SparkSession
    path: str
    schema: StructType
    folders: list[str]

    @cached_property
    def written(self) -> DataFrame:
        """The rows, with columns resolved by name and a ``write`` column holding the write ID."""
        schema = StructType(list(self.schema)).add("write", "string")
        if not self.folders:
            return create_small_dataframe(self.spark, [], schema)
        paths = [f"{self.path}/{folder}" for folder in self.folders]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The rows with only the table's columns."""
        return self.written.select(*self.schema.names)

    @property
    def partitions(self) -> set[str]:
        """The partition values present in this snapshot."""
        return set(map(_parse_partition_value, self.folders))

    def only(self, partitions: Partitions) -> "Snapshot":
        """Return a snapshot containing only the given partitions."""
        folders = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partitions
        ]
        return Snapshot(self.spark, self.path, self.schema, folders)

    def without(self, partitions: Partitions) -> "Snapshot":
        """Return a snapshot excluding the given partitions."""
        return self.only(self.partitions - set(partitions))

    def __add__(self, other: "Snapshot") -> "Snapshot":
        fields = {field.name: field for field in [*self.schema, *other.schema]}
        schema = StructType(list(fields.values()))
        return Snapshot(self.spark, self.path, schema, self.folders + other.folders)


class StoredTable:
    """A Parquet table with atomic commits, optionally partitioned by one column.

    ``notes`` holds small JSON metadata values committed together with the data, such as a period's
    source file or the last micro-batch applied.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.storage = Storage(spark)

    def _pointer(self) -> dict:
        name = self.storage.last_name(f"{self.path}/_published/*.json")
        if name is None:
            return {"version": 0, "fields": [], "folders": [], "notes": {}}
        return json.loads(self.storage.first_line(f"{self.path}/_published/{name}"))

    def _snapshot(self, pointer: dict) -> Snapshot:
        return Snapshot(
            self.spark, self.path, StructType.fromJson(pointer), pointer["folders"]
        )

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return self._pointer()["version"] > 0

    def notes(self) -> dict:
        """Return the current version's metadata."""
        return self._pointer()["notes"]

    def current(self) -> Snapshot:
        """Return the current snapshot, which is empty if nothing has been published."""
        return self._snapshot(self._pointer())

    def superseded(self) -> list[str]:
        """Return the paths of writes with no active folders, including drafts in progress."""
        active_writes = {folder.partition("/")[0] for folder in self.current().folders}
        writes = self.storage.names(f"{self.path}/write=*")
        return [f"{self.path}/{name}" for name in writes if name not in active_writes]

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        pointer = self._pointer()
        if not pointer["version"]:
            raise MissingDataError(f"nothing is published at {self.path}")
        return self._rows(pointer)

    def _rows(self, pointer: dict) -> DataFrame:
        return self._snapshot(pointer).rows

    def draft(
        self, df: DataFrame, arranged: bool = False, write_id: str | None = None
    ) -> Snapshot:
        """Write ``df`` as an unpublished snapshot that can be audited before publishing.

        Set ``arranged`` if the rows are already clustered by the partition column. Otherwise, they
        are rebalanced into a few well-sized files; Spark splits large partitions across tasks.
        ``write_id`` must be unused and defaults to a random ID.
        """
        if self.partition_by and not arranged:
            df = df.hint("rebalance", self.partition_by)
        folder = f"write={write_id or uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}", partitionBy=self.partition_by)
        folders = [folder]
        if self.partition_by:
            names = self.storage.names(f"{self.path}/{folder}/{self.partition_by}=*")
            folders = [f"{folder}/{name}" for name in names]
        return Snapshot(self.spark, self.path, df.schema, folders)

    def publish(
        self,
        draft: Snapshot,
        replacing: Partitions | None = None,
        notes: dict | None = None,
    ) -> str:
        """Commit a draft atomically, replacing the given partitions or the whole table.

        Returns the path of the new pointer file.
        """
        pointer = self._pointer()
        if replacing is not None:
            draft = self._snapshot(pointer).without(replacing) + draft
        new_pointer = {
            "version": pointer["version"] + 1,
            "fields": draft.schema.jsonValue()["fields"],
            "folders": draft.folders,
            "notes": pointer["notes"] | (notes or {}),
        }
        path = f"{self.path}/_published/{new_pointer['version']:09d}.json"
        self.storage.write_text(path, json.dumps(new_pointer))
        return path

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema if the table does not exist."""
        if not self.exists():
            self.publish(Snapshot(self.spark, self.path, schema, []))

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the stored rows."""
        draft = self.draft(df)
        self.publish(draft)
        return draft.rows

    def draft_upsert(self, df: DataFrame, keys: Sequence[str]) -> Snapshot:
        """Draft the affected partitions, combining ``df`` with existing rows that have other keys.

        The keys must determine the partition. Key comparison is null-safe.
        """
        updates = self.draft(df)
        existing = self.current().only(updates.partitions)
        if not existing.folders:
            return updates
        update_keys_df = updates.rows.select(*keys).distinct()
        return updates + self.draft(
            join_null_safe(existing.rows, update_keys_df, keys, "left_anti")
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, rewriting only the affected partitions."""
        draft = self.draft_upsert(df, keys)
        self.publish(draft, replacing=draft.partitions)
