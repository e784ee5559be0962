"""A streaming table writer with incremental compaction and snapshot expiration."""

import uuid
from collections import defaultdict, deque
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spillwatt.operators.joins import join_null_safe
from spillwatt.sources.stored_table import Partitions, Snapshot, StoredTable

# Readers must finish within this many micro-batches, after which the version they opened expires.
RETAINED_VERSIONS = 3


class LiveTable:
    """Writes micro-batches to a partitioned ``table``.

    Each batch adds a folder to every affected partition and compacts folders of equal or smaller
    size into it. This keeps both the folder count per partition and write amplification
    logarithmic. Folders written by this instance are deleted once none of the last
    ``RETAINED_VERSIONS`` versions references them; data from earlier runs is never deleted.

    A DataFrame passed to ``add`` is evaluated several times if it can overlap published partitions,
    so it should be materialized first.
    """

    def __init__(self, table: StoredTable, schema: StructType):
        table.create(schema)
        self.table = table
        self._partition = F.expr(f"ifnull(string({table.partition_by}), '')")
        self._versions = deque()
        self._written: dict[str, set[str]] = {}

    def _sizes(self, rows: DataFrame) -> dict[str, int]:
        return dict(rows.groupBy(self._partition).count().collect())

    def touched_by(self, rows: DataFrame) -> Snapshot:
        """Return the current snapshot, pruned to the partitions present in ``rows``."""
        current = self.table.current()
        return current.only(self._sizes(rows)) if current.folders else current

    def add(
        self,
        rows: DataFrame,
        keys: Sequence[str] = (),
        notes: dict | None = None,
        meeting: Partitions | None = None,
    ) -> None:
        """Upsert ``rows`` on ``keys``, or append them if no keys are given.

        The keys must determine the partition. Apart from compaction, only folders with a matching
        key are rewritten. ``meeting`` lists the published partitions that the rows may overlap and
        defaults to all. If there are none, ``rows`` is evaluated only once.
        """
        current = self.table.current()
        to_merge = existing = current if meeting is None else current.only(meeting)
        if existing.folders:
            sizes = self._sizes(rows)
            if not sizes:
                return
            to_merge = self._to_absorb(existing.only(sizes), rows, keys, sizes)
        retained_df = (
            join_null_safe(to_merge.rows, rows, keys, "left_anti")
            if keys
            else to_merge.rows
        )
        draft = self._draft(rows.unionByName(retained_df))
        if not draft.folders:
            self._expire()
            return
        self._publish(current, to_merge, draft, notes)

    def append(self, arranged: DataFrame) -> None:
        """Append rows in a single pass, without a shuffle.

        ``arranged`` must already be clustered by the partition column. Its rows are rewritten only
        in partitions that need compaction.
        """
        current = self.table.current()
        draft = self._draft(arranged, arranged=True)
        if not draft.folders:
            self._expire()
            return
        to_merge = existing = current.only(draft.partitions)
        if existing.folders:
            overlapping_df = draft.only(existing.partitions).rows
            to_merge = self._to_absorb(
                existing, overlapping_df, (), self._sizes(overlapping_df)
            )
        if partitions := to_merge.partitions:
            draft = draft.without(partitions) + self._draft(
                (draft.only(partitions) + to_merge).rows
            )
        self._publish(current, to_merge, draft)

    def _draft(self, rows: DataFrame, arranged: bool = False) -> Snapshot:
        write_id = uuid.uuid4().hex
        draft = self.table.draft(rows, arranged, write_id)
        self._written[f"write={write_id}"] = set(draft.folders)
        return draft

    def _publish(
        self,
        current: Snapshot,
        replaced: Snapshot,
        draft: Snapshot,
        notes: dict | None = None,
    ) -> None:
        retained = [
            folder for folder in current.folders if folder not in replaced.folders
        ]
        pointer_path = self.table.publish(
            replace(current, folders=retained) + draft, notes=notes
        )
        self._versions.append((pointer_path, {*retained, *draft.folders}))
        self._expire()

    def _to_absorb(
        self,
        existing: Snapshot,
        rows: DataFrame,
        keys: Sequence[str],
        sizes: dict[str, int],
    ) -> Snapshot:
        """Select folders to merge: those with a matching key or no larger than the pending write."""
        if not existing.folders:
            return existing
        flagged_df = existing.written.withColumn("_replaced", F.lit(False))
        if keys:
            update_keys_df = rows.select(*keys, F.lit(True).alias("_replaced"))
            flagged_df = join_null_safe(existing.written, update_keys_df, keys, "left")
        stats_df = flagged_df.groupBy(self._partition, "write").agg(
            F.count("*"), F.count_if("_replaced") > 0
        )
        sizes = dict(sizes)
        partitions_by_write = defaultdict(list)
        for partition, write_id, size, has_match in sorted(
            stats_df.collect(), key=lambda row: row[2]
        ):
            if has_match or size <= sizes[partition]:
                sizes[partition] += size
                partitions_by_write[write_id].append(partition)
        selected_folders = [
            folder
            for write_id, partitions in partitions_by_write.items()
            for folder in existing.only(partitions).folders
            if folder.startswith(f"write={write_id}/")
        ]
        return replace(existing, folders=selected_folders)

    def _expire(self) -> None:
        storage = self.table.storage
        if len(self._versions) > RETAINED_VERSIONS:
            storage.remove(self._versions.popleft()[0])
        referenced_folders = set().union(*(folders for _, folders in self._versions))
        for write_folder, folders in list(self._written.items()):
            for folder in folders - referenced_folders:
                storage.remove(f"{self.table.path}/{folder}")
            folders &= referenced_folders
            if not folders:
                storage.remove(f"{self.table.path}/{write_folder}")
                del self._written[write_folder]
