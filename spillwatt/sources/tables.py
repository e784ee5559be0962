"""Readers for the input folder, which holds one ``<name>.parquet`` file or folder per table.

The folder may also be a warehouse, whose staged datasets then serve as the sample tables.
"""

import posixpath
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spillwatt.errors import MissingDataError
from spillwatt.sources.datasets import CURTAILMENT_COLUMNS, REGISTERED_DATASETS, Dataset
from spillwatt.sources.frames import select_string_columns
from spillwatt.sources.storage import Storage
from spillwatt.sources.stored_table import StoredTable


def _build_string_schema(*columns: str) -> str:
    return ", ".join(f"{name} string" for name in columns)


# Explicit schemas align files by column name and avoid scanning every file's footer.
SCHEMAS = {
    "curtailment_wind": _build_string_schema(
        *CURTAILMENT_COLUMNS, "cod_origemrestricao", "dsc_restricao", "file_period"
    ),
    "curtailment_solar": _build_string_schema(
        *CURTAILMENT_COLUMNS, "cod_origemrestricao", "file_period"
    ),
    "generation_hourly": """
        din_instante string, id_subsistema string, nom_tipousina string, nom_usina string,
        id_ons string, ceg string, val_geracao string, file_period string""",
    "availability_hourly": """
        din_instante string, id_ons string, ceg string, val_potenciainstalada string,
        val_dispoperacional string, val_dispsincronizada string, file_period string""",
    "subsystem_series": """
        series_name string, id_subsistema string, id_destino string, din_instante string,
        val_medida string""",
    "published_files": """
        file_id bigint, dataset string, file_period string, file_url string,
        published_at timestamp_ntz, header_line string, crlf boolean""",
    "published_lines": "line_id bigint, file_id bigint, line_text string",
    "manifest_log": "line_no bigint, line_text string",
    "plant_registry": """
        entry_id bigint, ceg string, plant_name string, plant_type string, fuel string,
        capacity_mw decimal(12,3), uf string, subsystem string, lat double, lon double,
        plant_status string, commercial_op_date date""",
    "plant_owners": """
        stake_id bigint, ceg string, cnpj string, razao_social string,
        ownership_pct decimal(9,4)""",
    "debenture_offers": """
        offer_id bigint, isin string, cnpj string, series_name string, volume decimal(18,2),
        issue_date date, maturity date, guarantees array<string>, lei12431_flag boolean""",
    "company_filings": """
        filing_id bigint, cnpj string, razao_social string, cvm_code string, sector string,
        doc_type string, period_end date, filed_at timestamp_ntz,
        figures struct<revenue: decimal(18,2), ebitda: decimal(18,2), interest: decimal(18,2),
                       debt: decimal(18,2)>,
        subject string""",
    "loan_book": "position_id bigint, cnpj string, isin string, principal decimal(18,2)",
}

# By default, a stream ignores files over a week older than the newest, which can skip backfills.
MAX_FILE_AGE = "36500d"


def get_staging_table(
    spark: SparkSession, warehouse: str, dataset: Dataset
) -> StoredTable:
    """Return the warehouse's staging table for a dataset."""
    return StoredTable(
        spark, posixpath.join(warehouse, "staging", dataset.name), "file_period"
    )


class Tables:
    """Reads the input tables by name. Tables not listed in ``only`` are treated as missing."""

    def __init__(
        self, spark: SparkSession, folder: str, only: Collection[str] = tuple(SCHEMAS)
    ):
        self.spark = spark
        self.folder = str(folder)
        self._visible = only
        self._storage = Storage(spark)

    def __getitem__(self, name: str) -> DataFrame:
        if (df := self.get(name)) is None:
            raise MissingDataError(f"{self.folder} has no table {name}")
        return df

    def get(self, name: str) -> DataFrame | None:
        """Read a table with its declared schema, or return ``None`` if it is missing."""
        if name not in self._visible:
            return None
        if self._storage.exists(self._path(name)):
            return self._from_files(name)
        return self._from_staging(name)

    def staged(self, dataset: Dataset) -> DataFrame | None:
        """Read all staged periods of a dataset, or return ``None`` if it is missing."""
        return self.get(dataset.table)

    def _path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")

    def _from_files(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def _from_staging(self, name: str) -> DataFrame | None:
        dataset = next((ds for ds in REGISTERED_DATASETS if ds.table == name), None)
        if (
            dataset
            and (table := get_staging_table(self.spark, self.folder, dataset)).exists()
        ):
            return select_string_columns(
                table.read(), StructType.fromDDL(SCHEMAS[name]).names
            )
        return None


class StreamingTableReader(Tables):
    """Reads the input tables as streaming file sources."""

    def __init__(self, spark: SparkSession, folder: str, files_per_batch: int = 10_000):
        super().__init__(spark, folder)
        self.files_per_batch = files_per_batch

    def _from_files(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The file source rejects a path to a single file but accepts a glob that matches one.
        path = self._path(
            name if self._storage.is_folder(self._path(name)) else f"{{{name}}}"
        )
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        return reader.parquet(path)

    def _from_staging(self, name: str) -> None:
        """Return ``None``: staging tables are not append-only, so they cannot be streamed."""
