"""A publisher that reconstructs files from a two-table archive of all published versions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spillwatt.operators.joins import get_latest_per_key, union_by_name
from spillwatt.session import create_scratch_dir
from spillwatt.sources import transfer
from spillwatt.sources.datasets import Dataset, describe_datasets
from spillwatt.sources.delimited import (
    check_headers,
    read_delimited,
    split_fields,
    unquote,
)
from spillwatt.sources.frames import create_small_dataframe, select_string_columns
from spillwatt.sources.publishers import PublishedFile, RequestedPeriods
from spillwatt.sources.storage import Storage
from spillwatt.sources.tables import Tables


@dataclass(frozen=True)
class Archive:
    """Published files, with one ``files`` row per version and one ``lines`` row per body line.

    A version consists of its header followed by its lines in ascending ``line_id`` order, each
    with its line terminator.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> "Archive":
        """Create an archive from the input tables."""
        return cls(tables["published_files"], tables["published_lines"])

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the archive."""
        return self.files.sparkSession

    def before(self, cutoff_date: date) -> "Archive":
        """Return a snapshot containing only versions published before ``cutoff_date``."""
        return replace(
            self, files=self.files.where(f"published_at < TIMESTAMP_NTZ'{cutoff_date}'")
        )

    def headers(self, datasets: Sequence[Dataset]) -> DataFrame:
        """Return the datasets' file versions with their header validation results."""
        return check_headers(
            self.files.join(describe_datasets(self.spark, datasets), "dataset")
        )

    def periods(self, datasets: Sequence[Dataset]) -> RequestedPeriods:
        """List all published periods for the given datasets."""
        datasets_by_name = {dataset.name: dataset for dataset in datasets}
        files_df = self.files.where(F.col("dataset").isin(*datasets_by_name))
        period_rows = files_df.select("dataset", "file_period").distinct().collect()
        return [
            (datasets_by_name[name], period) for name, period in sorted(period_rows)
        ]

    def offers(self, requested_periods: RequestedPeriods) -> list[PublishedFile]:
        """Return the latest version per requested period, breaking ties by highest ``file_id``."""
        keys = [f"{dataset.name}/{period}" for dataset, period in requested_periods]
        versions_df = self.files.where(
            F.concat_ws("/", "dataset", "file_period").isin(keys)
        )
        latest_df = get_latest_per_key(
            versions_df, ["dataset", "file_period"], ["published_at", "file_id"]
        )
        latest_files = sorted(latest_df.collect())
        if not latest_files:
            return []
        files_df = create_small_dataframe(
            self.spark, map(Row.asDict, latest_files), self.files.schema
        )
        # Filter on literal IDs so predicate pushdown can skip the lines of other versions.
        lines_df = self.lines.where(
            F.col("file_id").isin([file.file_id for file in latest_files])
        )
        prefix = _write_parts(files_df, lines_df)
        return [
            PublishedFile(
                f.dataset, f.file_period, f.file_url, f"{prefix}{f.file_id}/", f.file_id
            )
            for f in latest_files
        ]

    def fingerprints(self) -> DataFrame:
        """Return every file version with its hash, size and line count."""
        return transfer.fingerprint_files(self._located(self.files))

    def export(self, files_df: DataFrame, output_dir: str) -> DataFrame:
        """Export versions as ordered part files to a new directory; add ``path`` and ``lines``."""
        prefix = _write_parts(
            files_df, self.lines, Storage(self.spark).qualified(output_dir)
        )
        line_counts_df = self.lines.groupBy("file_id").count()
        return files_df.join(line_counts_df, "file_id", "left").select(
            *files_df.columns,
            F.format_string("%s%d/", F.lit(prefix), "file_id").alias("path"),
            F.expr("zeroifnull(count) + int(header_line IS NOT NULL) AS lines"),
        )

    def read_as_files(
        self, datasets: Sequence[Dataset], columns: Sequence[str]
    ) -> DataFrame:
        """Read ``file_id`` and ``columns`` from each valid version as CSV, using its own header.

        Line order does not matter here, so lines are written without sorting or repartitioning.
        """
        parts_dir = f"{create_scratch_dir(self.spark, 'files')}/parts"
        valid_df = self.headers(datasets).where("valid")
        lines_df = self.lines.join(valid_df, "file_id", "left_semi").select(
            "file_id", "line_text"
        )
        lines_df.write.partitionBy("file_id").text(
            parts_dir, compression="none", lineSep="\n"
        )
        partitions = set(Storage(self.spark).names(f"{parts_dir}/file_id=*"))
        layouts_df = valid_df.groupBy("names", "delimiter").agg(
            F.collect_list("file_id")
        )
        parsed_dfs = [
            read_delimited(
                self.spark,
                paths,
                header_names,
                delimiter,
                base_path=parts_dir,
                header=False,
            )
            for header_names, delimiter, file_ids in layouts_df.collect()
            if (
                paths := [
                    f"{parts_dir}/file_id={file_id}"
                    for file_id in file_ids
                    if f"file_id={file_id}" in partitions
                ]
            )
        ] or [self.files.select("file_id").where("false")]
        combined_df = union_by_name(
            select_string_columns(df, ["file_id", *columns]) for df in parsed_dfs
        )
        return combined_df.withColumn("file_id", F.col("file_id").cast("bigint"))

    def parse(self, headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Parse ``file_id`` and ``columns`` directly from well-formed rows of the lines table.

        ``headers_df`` holds the rows from :meth:`headers` for the versions to parse. The result
        matches :meth:`read_as_files`, but needs a single scan and no intermediate files.
        """
        positions = [F.nullifzero(F.array_position("names", name)) for name in columns]
        layouts_df = headers_df.select(
            "file_id",
            "delimiter",
            F.size("names").alias("width"),
            F.array(*positions).cast("array<int>").alias("positions"),
        )
        # Explode a single-element array so the field count filter does not split each line again.
        fields = F.explode(
            F.array(split_fields(F.col("line_text"), F.col("delimiter")))
        )
        split_df = self.lines.join(layouts_df, "file_id").withColumn("fields", fields)
        value_cols = [
            F.nullif(
                unquote(F.expr(f"element_at(fields, positions[{i}])")), F.lit("")
            ).alias(name)
            for i, name in enumerate(columns)
        ]
        return split_df.where("size(fields) = width").select("file_id", *value_cols)

    def _located(self, files_df: DataFrame) -> DataFrame:
        location = F.format_string(
            "%s%d/", F.lit(_write_parts(files_df, self.lines)), "file_id"
        )
        repartitioned_df = files_df.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        return repartitioned_df.withColumn("location", location)


def _write_parts(
    files_df: DataFrame, lines_df: DataFrame, output_dir: str | None = None
) -> str:
    """Write file contents as ordered part files and return the path prefix preceding each file ID.

    The sort range-partitions the lines, so a very large file is distributed across many tasks.
    """
    output_dir = (
        output_dir or f"{create_scratch_dir(files_df.sparkSession, 'archive')}/parts"
    )
    headers_df = files_df.where("header_line IS NOT NULL").selectExpr(
        "file_id", "CAST(NULL AS BIGINT) AS line_id", "header_line AS line_text", "crlf"
    )
    body_lines_df = lines_df.join(files_df.select("file_id", "crlf"), "file_id")
    (
        headers_df.coalesce(1)
        .unionByName(body_lines_df)
        .orderBy("file_id", F.asc_nulls_first("line_id"))
        .selectExpr("file_id", r"if(crlf, concat(line_text, '\r'), line_text) AS value")
        .write.partitionBy("file_id")
        .text(output_dir, compression="none", lineSep="\n")
    )
    return f"{output_dir}/file_id="
