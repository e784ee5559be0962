"""Hash and copy files of any size on the executors.

SHA-256 must process a file's bytes in order, so the unit of parallelism is the file. A task streams
it in fixed-size blocks directly from shared storage. This avoids shuffling, sorting and loading
whole files into memory, and Spark's 2 GB limit on binary values does not apply.

A ``location`` is a fully qualified path to either a file or, with a trailing slash, a folder of
numbered part files that are concatenated to form the file.
"""

import hashlib
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 8 << 20
_FINGERPRINT_SCHEMA = "sha256 string, bytes bigint, rows bigint, lines bigint"


def fingerprint_files(files_df: DataFrame) -> DataFrame:
    """Add ``sha256``, ``bytes``, ``rows`` and ``lines`` columns for the file at each ``location``.

    ``rows`` counts line feeds; ``lines`` also counts an unterminated final line.
    """
    return _map_files(
        files_df,
        lambda file: _compute_fingerprint(file["location"]),
        _FINGERPRINT_SCHEMA,
    )


def copy(files_df: DataFrame) -> DataFrame:
    """Copy each ``location`` to its ``target`` folder; add its fingerprint, ``path``, ``copied``.

    A file is skipped if its hash matches the row's optional ``known_sha256`` and that copy still
    exists. Copies are renamed to a content-addressed path only once complete, so failed, retried
    and speculative tasks are safe.
    """
    return _map_files(
        files_df, _copy_file, f"{_FINGERPRINT_SCHEMA}, path string, copied boolean"
    )


def get_copy_path(target: str, sha256: str) -> str:
    """Return the path where :func:`copy` writes a file with the given hash."""
    return f"{target}/{sha256}.csv"


def _map_files(
    files_df: DataFrame, func: Callable[[dict], dict], extra_schema: str
) -> DataFrame:
    schema = StructType([*files_df.schema, *StructType.fromDDL(extra_schema)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [file | func(file) for file in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return files_df.mapInArrow(process_batches, schema)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def _exists(uri: str) -> bool:
    filesystem, path = _locate(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def part_number(path: str) -> tuple[int, ...]:
    """Return a part file's sort key: its partition index and file counter."""
    return tuple(
        map(int, re.search(r"/part-(\d+)-[^/]*[-.]c(\d+)\.txt$", path).groups())
    )


def _list_parts(location: str) -> tuple[fs.FileSystem, list[str]]:
    uri = location.rstrip("/")
    filesystem, path = _locate(uri)
    if uri == location:
        return filesystem, [path]
    if not _exists(uri) and _exists(posixpath.dirname(uri)):
        # Spark does not create a folder for an empty file.
        return filesystem, []
    entries = filesystem.get_file_info(fs.FileSelector(path))
    parts = [entry.path for entry in entries if entry.base_name.startswith("part-")]
    return filesystem, sorted(parts, key=part_number)


def _get_size(location: str) -> int:
    filesystem, parts = _list_parts(location)
    return sum(entry.size for entry in filesystem.get_file_info(parts))


def _read_blocks(location: str) -> Iterator[bytes]:
    filesystem, parts = _list_parts(location)
    for part in parts:
        with filesystem.open_input_stream(part, compression=None) as stream:
            while block := stream.read(_BLOCK_BYTES):
                yield block


def _compute_fingerprint(location: str, sink: pa.NativeFile | None = None) -> dict:
    digest = hashlib.sha256()
    size = 0
    line_feeds = 0
    has_unterminated_line = False
    for block in _read_blocks(location):
        digest.update(block)
        size += len(block)
        line_feeds += block.count(b"\n")
        has_unterminated_line = not block.endswith(b"\n")
        if sink is not None:
            sink.write(block)
    return {
        "sha256": digest.hexdigest(),
        "bytes": size,
        "rows": line_feeds,
        "lines": line_feeds + has_unterminated_line,
    }


def _copy_file(file: dict) -> dict:
    target = file["target"]
    known_hash = file.get("known_sha256")
    known_path = get_copy_path(target, known_hash)
    # If the sizes differ, the file has changed, so hash it only once, during the copy.
    if (
        known_hash
        and _exists(known_path)
        and _get_size(known_path) == _get_size(file["location"])
    ):
        fingerprint = _compute_fingerprint(file["location"])
        if fingerprint["sha256"] == known_hash:
            return fingerprint | {"path": known_path, "copied": False}

    filesystem, folder = _locate(target)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        fingerprint = _compute_fingerprint(file["location"], sink)
    filesystem.move(temp_path, get_copy_path(folder, fingerprint["sha256"]))
    return fingerprint | {
        "path": get_copy_path(target, fingerprint["sha256"]),
        "copied": True,
    }
