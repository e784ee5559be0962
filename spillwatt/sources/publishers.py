"""Sources from which published files are fetched."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import SparkSession

from spillwatt.errors import MissingDataError
from spillwatt.sources.datasets import Dataset
from spillwatt.sources.storage import Storage

# Datasets and periods to load.
RequestedPeriods = Sequence[tuple[Dataset, str]]


@dataclass(frozen=True)
class PublishedFile:
    """A publisher's current file for a period; ``location`` is the path to read it from."""

    dataset: str
    file_period: str
    url: str
    location: str
    file_id: int | None = None


class Publisher(Protocol):
    """A source of one file per dataset and period."""

    def offers(self, requested: RequestedPeriods) -> list[PublishedFile]:
        """Return the current file for each requested dataset and period that is published."""


class FolderPublisher:
    """A publisher that uses the grid operator's layout: ``<root>/<dataset folder>/<file name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self._storage = Storage(spark)
        self._root = self._storage.qualified(str(root))
        # Fail fast: a mistyped root would otherwise look like a publisher with no files.
        if not self._storage.exists(self._root):
            raise MissingDataError(f"there is no publisher folder {self._root}")

    def offers(self, requested: RequestedPeriods) -> list[PublishedFile]:
        """Return the requested files that exist."""
        files = []
        for dataset, period in requested:
            path = posixpath.join(self._root, dataset.folder, dataset.file_name(period))
            if self._storage.exists(path):
                files.append(
                    PublishedFile(dataset.name, period, url=path, location=path)
                )
        return files
