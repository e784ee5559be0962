"""Landing: copy published files into the raw layer, unchanged, and record their provenance.

A file is committed by its manifest record, which is written after the copy completes. Landing is
therefore atomic per file, and the next run picks up whatever an interrupted run left unfinished.
"""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row

from spillwatt.sources import transfer
from spillwatt.sources.datasets import (
    MART_DATASETS,
    Dataset,
    list_trailing_months,
    resolve_datasets,
)
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.sources.publishers import PublishedFile, Publisher, RequestedPeriods
from spillwatt.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

# Called with the step name and its files each time a batch of files is committed.
ProgressCallback = Callable[[str, list], None]

_FILE_SCHEMA = "dataset string, file_period string, url string, file_id bigint, previous_sha256 string"
_REQUEST_SCHEMA = f"{_FILE_SCHEMA}, location string, target string, known_sha256 string"
_RESULT_SCHEMA = (
    f"{_FILE_SCHEMA}, status string, sha256 string, bytes bigint, rows bigint"
)


def log_progress(step: str, files: list) -> None:
    """Log the number of completed files. This is the default :data:`ProgressCallback`."""
    log.info("%s: %d more files done", step, len(files))


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading ``sources`` over the ``months`` ending at ``end`` (default: this month).

    ``force`` lands files even if their content is unchanged. Files are processed in batches of
    ``files_per_step``, so that a long backfill keeps its progress when it is interrupted.
    """

    sources: Sequence[Dataset | str] = MART_DATASETS
    months: int = 3
    end: str | None = None
    force: bool = False
    files_per_step: int = 256

    def __post_init__(self) -> None:
        # Reject an unknown dataset or a malformed month before any work is done.
        self.wanted()

    @property
    def datasets(self) -> tuple[Dataset, ...]:
        """The selected datasets."""
        return resolve_datasets(self.sources)

    def wanted(self) -> RequestedPeriods:
        """Return the (dataset, period) pairs to load."""
        months = list_trailing_months(self.end, self.months)
        return [
            (dataset, period)
            for dataset in self.datasets
            for period in dataset.periods(months)
        ]


def land_files(
    warehouse: Warehouse,
    publisher: Publisher,
    options: LoadOptions,
    wanted: RequestedPeriods | None = None,
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Land the ``wanted`` periods (default: those in ``options``) and return a row for each.

    ``status`` is ``absent`` if no file is published, ``skipped`` if the hash matches the latest
    manifest record and that copy still exists, and otherwise ``ok``. Only ``ok`` files are added to
    the manifest.
    """
    wanted = options.wanted() if wanted is None else wanted
    previous_hashes = {
        key: record.sha256 for key, record in warehouse.manifest.current().items()
    }
    results = {
        (dataset.name, period): {
            "dataset": dataset.name,
            "file_period": period,
            "previous_sha256": previous_hashes.get((dataset.name, period)),
            "status": "absent",
        }
        for dataset, period in wanted
    }
    for batch in batched(publisher.offers(wanted), options.files_per_step):
        files = _fetch_files(warehouse, batch, previous_hashes, options.force)
        results |= {(file.dataset, file.file_period): file.asDict() for file in files}
        if landed := [file for file in files if file.status == "ok"]:
            warehouse.manifest.append(landed)
            progress("landing", landed)

    log.info(
        "landing: %s", dict(Counter(result["status"] for result in results.values()))
    )
    return create_small_dataframe(warehouse.spark, results.values(), _RESULT_SCHEMA)


def _fetch_files(
    warehouse: Warehouse,
    files: Sequence[PublishedFile],
    previous_hashes: dict,
    force: bool,
) -> list[Row]:
    requests = []
    for file in files:
        previous_hash = previous_hashes.get((file.dataset, file.file_period))
        requests.append(
            vars(file)
            | {
                "target": warehouse.period_folder(
                    "raw", file.dataset, file.file_period
                ),
                "previous_sha256": previous_hash,
                "known_sha256": None if force else previous_hash,
            }
        )
    copy_results = transfer.copy(
        create_small_dataframe(warehouse.spark, requests, _REQUEST_SCHEMA)
    )
    return copy_results.selectExpr(
        "*", "if(copied, 'ok', 'skipped') AS status"
    ).collect()
