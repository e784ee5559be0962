"""Staging layer: validate raw files against their required columns, then stage or quarantine them.

Columns are stored as strings so that malformed values cannot fail a load. A valid file overwrites
its entire period; a rejected file leaves the period's existing rows unchanged.
"""

import json
import logging
import operator
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spillwatt.operators.joins import union_by_name
from spillwatt.session import run_concurrently
from spillwatt.sources import transfer
from spillwatt.sources.datasets import Dataset
from spillwatt.sources.delimited import check_headers, read_delimited
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.sources.storage import Storage
from spillwatt.sources.stored_table import Snapshot, StoredTable
from spillwatt.warehouse.landing import LoadOptions, ProgressCallback, log_progress
from spillwatt.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

_RESULT_SCHEMA = """
    dataset string, file_period string, file_id bigint, status string,
    missing_columns array<string>, staged_rows bigint, dropped_lines bigint"""


@dataclass(frozen=True)
class RawFile:
    """A complete raw file with ``lines`` lines. Within a period, newer files have a higher ``rank``.

    A ``path`` with a trailing slash is a directory of numbered part files.
    """

    dataset: Dataset
    period: str
    path: str
    lines: int
    rank: list[int]
    file_id: int | None = None

    def parts(self, storage: Storage) -> list[str]:
        """Return the part file paths in order. The first part contains the header."""
        if not self.path.endswith("/"):
            return [self.path]
        names = storage.names(f"{self.path}part-*")
        return sorted((self.path + name for name in names), key=transfer.part_number)

    def header_line(self, storage: Storage) -> str | None:
        """Return the first line, or ``None`` if the file is empty."""
        return next(map(storage.first_line, self.parts(storage)), None)

    def outcome(self, status: str, **details) -> dict:
        """Build the status record that the warehouse stores for this file."""
        return {
            "dataset": self.dataset.name,
            "file_period": self.period,
            "file_id": self.file_id,
            "rank": self.rank,
            "status": status,
            **details,
        }


class InspectedFile(NamedTuple):
    """A raw file and its header validation result (``names``, ``missing_columns``, ``valid``)."""

    file: RawFile
    header: Row


def stage(
    warehouse: Warehouse,
    options: LoadOptions,
    on_progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Sync staging with the raw layer and return a status row for each current raw file.

    The load is incremental: files are skipped unless they landed after they were last staged or
    quarantined.
    """
    results, pending_files = [], []
    manifest_records = warehouse.manifest.current()
    for dataset in options.datasets:
        metadata_by_period = warehouse.staging(dataset).notes()
        for file in _list_raw_files(warehouse, dataset, manifest_records):
            metadata = metadata_by_period.get(file.period)
            if metadata and metadata["rank"] == file.rank:
                results.append(metadata)
            elif warehouse.storage.exists(
                rejection_path := _get_rejection_record_path(warehouse, file)
            ):
                results.append(json.loads(warehouse.storage.first_line(rejection_path)))
            elif warehouse.storage.exists(file.path):
                pending_files.append(file)
            else:
                log.warning(
                    "the landed copy of %s %s is gone", dataset.name, file.period
                )

    for batch in batched(pending_files, options.files_per_step):
        batch_results = stage_or_quarantine(
            warehouse, inspect_headers(warehouse, batch)
        )
        results += batch_results
        on_progress("staging", batch_results)

    log.info("staging: %s", dict(Counter(result["status"] for result in results)))
    return create_small_dataframe(warehouse.spark, results, _RESULT_SCHEMA)


def _list_raw_files(
    warehouse: Warehouse, dataset: Dataset, manifest_records: dict
) -> list[RawFile]:
    files = []
    for (name, period), record in sorted(manifest_records.items()):
        if name == dataset.name:
            path = transfer.get_copy_path(
                warehouse.period_folder("raw", name, period), record.sha256
            )
            files.append(
                RawFile(
                    dataset,
                    period,
                    path,
                    record.lines,
                    [record.line_no],
                    record.file_id,
                )
            )
    return files


def inspect_headers(
    warehouse: Warehouse, files: Sequence[RawFile]
) -> list[InspectedFile]:
    """Read each file's header and validate it against the dataset's required columns."""
    headers_df = create_small_dataframe(
        warehouse.spark,
        [
            {
                "n": i,
                "header_line": file.header_line(warehouse.storage),
                **vars(file.dataset),
            }
            for i, file in enumerate(files)
        ],
        "n int, header_line string, delimiter string, required_columns array<string>",
    )
    return [
        InspectedFile(files[header.n], header)
        for header in check_headers(headers_df).collect()
    ]


def stage_or_quarantine(
    warehouse: Warehouse, inspected_files: Sequence[InspectedFile]
) -> list[dict]:
    """Stage the valid files (at most one per period) and quarantine the invalid ones."""
    valid_by_dataset, rejected = defaultdict(list), []
    for inspected in inspected_files:
        (
            valid_by_dataset[inspected.file.dataset]
            if inspected.header.valid
            else rejected
        ).append(inspected)
    actions = [
        partial(_replace_periods, warehouse, *item) for item in valid_by_dataset.items()
    ]
    if rejected:
        actions.append(partial(_quarantine_files, warehouse, rejected))
    return [
        result
        for results in run_concurrently(warehouse.spark, actions)
        for result in results
    ]


def _replace_periods(
    warehouse: Warehouse, dataset: Dataset, files: list[InspectedFile]
) -> list[dict]:
    """Write a dataset's files with one Spark job per column set, then publish them together."""
    table = warehouse.staging(dataset)
    files_by_columns = defaultdict(list)
    for inspected in files:
        files_by_columns[frozenset(inspected.header.names)].append(inspected)
    writes = [
        partial(_draft_period_snapshot, table, group)
        for group in files_by_columns.values()
    ]
    snapshot = reduce(operator.add, run_concurrently(warehouse.spark, writes))

    counts_df = snapshot.rows.groupBy(F.ifnull("file_period", F.lit(""))).count()
    row_counts = Counter(dict(counts_df.collect()))
    metadata_by_period = {
        file.period: file.outcome(
            "staged",
            missing_columns=[],
            staged_rows=row_counts[file.period],
            dropped_lines=file.lines - 1 - row_counts[file.period],
            columns=[name for name in dict.fromkeys(header.names) if name],
        )
        for file, header in files
    }
    table.publish(
        snapshot, replacing=metadata_by_period.keys(), notes=metadata_by_period
    )
    return list(metadata_by_period.values())


def _draft_period_snapshot(table: StoredTable, files: list[InspectedFile]) -> Snapshot:
    period_dfs = []
    for file, header in files:
        first_part, *remaining_parts = file.parts(table.storage)
        read_args = header.names, file.dataset.delimiter
        df = read_delimited(table.spark, [first_part], *read_args)
        if remaining_parts:
            df = df.union(
                read_delimited(table.spark, remaining_parts, *read_args, header=False)
            )
        period_dfs.append(df.withColumn("file_period", F.lit(file.period)))
    # Each input split belongs to a single period, so no shuffle is needed.
    return table.draft(union_by_name(period_dfs), arranged=True)


def _get_rejection_record_path(warehouse: Warehouse, file: RawFile) -> str:
    quarantine_dir = warehouse.period_folder(
        "quarantine", file.dataset.name, file.period
    )
    return f"{quarantine_dir}/{'_'.join(map(str, file.rank))}.json"


def _quarantine_files(
    warehouse: Warehouse, rejected: list[InspectedFile]
) -> list[dict]:
    copy_requests = [
        {
            "n": i,
            "location": file.path,
            "target": warehouse.period_folder(
                "quarantine", file.dataset.name, file.period
            ),
        }
        for i, (file, _) in enumerate(rejected)
    ]
    requests_df = create_small_dataframe(
        warehouse.spark, copy_requests, "n int, location string, target string"
    )
    records = []
    for copy_result in transfer.copy(requests_df).collect():
        file, header = rejected[copy_result.n]
        log.warning(
            "%s %s lacks %s", file.dataset.name, file.period, header.missing_columns
        )
        record = file.outcome(
            "quarantined",
            missing_columns=header.missing_columns,
            sha256=copy_result.sha256,
            bytes=copy_result.bytes,
            path=copy_result.path,
        )
        if not warehouse.storage.exists(
            path := _get_rejection_record_path(warehouse, file)
        ):
            warehouse.storage.write_text(path, json.dumps(record))
        records.append(record)
    return records
