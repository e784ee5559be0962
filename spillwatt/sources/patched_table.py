"""A table that is written in full, in any row order, and then updated through patches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillwatt.operators.joins import union_by_name
from spillwatt.sources.stored_table import Partitions, StoredTable


class PatchedTable(StoredTable):
    """An unpartitioned table that supports overwriting rows by their value of ``column``.

    Each patch is written to a new folder and merged on read; the table metadata records which
    values it overrides. Existing files are never rewritten, and the next full overwrite discards
    all patches. Null is treated as the empty string.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self._column = column

    @staticmethod
    def _patches(pointer: dict) -> dict[str, str]:
        patches = pointer["notes"].get("patches", {})
        return {
            value: folder
            for value, folder in patches.items()
            if folder in pointer["folders"]
        }

    def _rows(self, pointer: dict) -> DataFrame:
        snapshot = self._snapshot(pointer)
        patches = self._patches(pointer)
        if not patches:
            return snapshot.rows
        patch_key = F.ifnull(self._column, F.lit(""))
        return union_by_name(
            replace(snapshot, folders=[folder]).rows.where(
                ~patch_key.isin(
                    [value for value, patch in patches.items() if patch != folder]
                )
            )
            for folder in snapshot.folders
        )

    def patch(self, df: DataFrame, values: Partitions) -> None:
        """Replace all existing rows whose patch column is in ``values`` with ``df``."""
        if not values:
            return self.create(df.schema)
        pointer, draft = self._pointer(), self.draft(df)
        old_patches = self._patches(pointer)
        new_patches = old_patches | dict.fromkeys(values, draft.folders[0])
        obsolete_folders = set(old_patches.values()) - set(new_patches.values())
        retained_folders = [
            folder for folder in pointer["folders"] if folder not in obsolete_folders
        ]
        snapshot = replace(self._snapshot(pointer), folders=retained_folders) + draft
        self.publish(snapshot, notes={"patches": new_patches})
