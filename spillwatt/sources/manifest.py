"""The ingestion manifest: a provenance log with one JSON line per landed file."""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spillwatt.operators.provenance import get_latest_records
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.sources.storage import Storage
from spillwatt.sources.tables import SCHEMAS, Tables

RECORD_SCHEMA = """
    source string, period string, url string, sha256 string, bytes bigint, rows bigint,
    status string, fetched_at string"""

# DataFrames are unordered and fetch timestamps can tie, so each record stores its line number.
_STORED_RECORD_SCHEMA = f"line_no bigint, {RECORD_SCHEMA}, lines bigint, file_id bigint"
_STRICT_JSON_OPTIONS = {
    "mode": "FAILFAST",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_log(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_no`` and ``line_text`` rows into typed manifest records.

    Blank lines are ignored. Any other line that is not exactly one JSON object fails the job.
    """
    # The JSON parser ignores anything after the first value. To detect trailing content, wrap the
    # line in an array ending with a sentinel that the line cannot forge: its own hash.
    json_array = F.expr(
        """concat('[', line_text, ',{"bytes":', xxhash64(line_text), '}]')"""
    )
    parsed = F.from_json(
        json_array, f"array<struct<{RECORD_SCHEMA}>>", _STRICT_JSON_OPTIONS
    )
    non_blank_df = lines_df.where(r"line_text RLIKE r'(?U)\S'")
    validation_expr = """
        if(size(parsed) = 2 AND get(parsed, 0) IS NOT NULL
           AND get(parsed, 1).bytes = xxhash64(line_text), slice(parsed, 1, 1),
           raise_error(format_string('manifest line %d is not one JSON object', line_no)))"""
    return non_blank_df.withColumn("parsed", parsed).selectExpr(
        "line_no", f"inline({validation_expr})"
    )


def read_log_table(tables: Tables) -> DataFrame:
    """Read manifest records from the input tables, treating a missing log as empty."""
    lines_df = tables.get("manifest_log")
    if lines_df is None:
        lines_df = create_small_dataframe(tables.spark, [], SCHEMAS["manifest_log"])
    return parse_log(lines_df)


class Manifest:
    """A warehouse's append-only ingestion log, stored as a directory of JSON Lines files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._storage = Storage(spark)

    def records(self) -> DataFrame:
        """Return all manifest records, or an empty DataFrame if no files have been landed."""
        if not self._length():
            return create_small_dataframe(self._spark, [], _STORED_RECORD_SCHEMA)
        return self._spark.read.options(**_STRICT_JSON_OPTIONS).json(
            self._folder, _STORED_RECORD_SCHEMA
        )

    def current(self) -> dict[tuple[str, str], Row]:
        """Return the latest record per dataset and period, identifying the current raw files."""
        if not self._length():
            return {}
        return {
            (r.source, r.period): r
            for r in get_latest_records(self.records()).collect()
        }

    def append(self, files: list[Row]) -> None:
        """Atomically append records for the landed files."""
        if not files:
            return
        first_line_no = self._length() + 1
        fetched_at = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%S}+00:00"
        copied_fields = ("url", "sha256", "bytes", "rows", "lines", "file_id", "status")
        records = [
            {"line_no": line_no, "source": file.dataset, "period": file.file_period}
            | {name: file[name] for name in copied_fields}
            | {"fetched_at": fetched_at}
            for line_no, file in enumerate(files, first_line_no)
        ]
        text = "".join(f"{json.dumps(record)}\n" for record in records)
        self._storage.write_text(
            f"{self._folder}/{records[-1]['line_no']:012d}.jsonl", text
        )

    def _length(self) -> int:
        """Return the record count; each log file is named after its last record's line number."""
        last_file_name = self._storage.last_name(f"{self._folder}/*.jsonl")
        return int(last_file_name.removesuffix(".jsonl")) if last_file_name else 0
