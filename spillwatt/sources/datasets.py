"""Publisher dataset definitions. Loading a new dataset only requires a definition here."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spillwatt.errors import UnknownDatasetError
from spillwatt.sources.frames import create_small_dataframe


@dataclass(frozen=True)
class Dataset:
    """A series of delimited files, one per month or year.

    ``folder`` and ``file_prefix`` locate the files at the publisher, and ``table`` is the staging
    table name. Files must contain all ``required_columns``, in any order; extra columns are
    allowed. ``source`` tags curtailment samples with their technology.
    """

    name: str
    table: str
    folder: str
    file_prefix: str
    required_columns: tuple[str, ...]
    annual: bool = False
    delimiter: str = ";"
    source: str | None = None
    sample_hours: float = 0.5

    def periods(self, months: Iterable[str]) -> list[str]:
        """Return the distinct file periods covering the given ``YYYY-MM`` months."""
        return list(
            dict.fromkeys(month[:4] if self.annual else month for month in months)
        )

    def file_name(self, period: str) -> str:
        """Return the published file name for a period."""
        return f"{self.file_prefix}_{period.replace('-', '_')}.csv"


# Column, folder and file names are defined by the grid operator.
CURTAILMENT_COLUMNS = (
    "id_subsistema",
    "nom_subsistema",
    "id_estado",
    "nom_estado",
    "nom_usina",
    "id_ons",
    "ceg",
    "din_instante",
    "val_geracao",
    "val_geracaoreferencia",
    "val_geracaoreferenciafinal",
    "cod_razaorestricao",
)
WIND = Dataset(
    name="ons.curtailment_wind",
    table="curtailment_wind",
    folder="restricao_coff_eolica_tm",
    file_prefix="RESTRICAO_COFF_EOLICA",
    required_columns=CURTAILMENT_COLUMNS,
    source="wind",
)
SOLAR = Dataset(
    name="ons.curtailment_solar",
    table="curtailment_solar",
    folder="restricao_coff_fotovoltaica_tm",
    file_prefix="RESTRICAO_COFF_FOTOVOLTAICA",
    required_columns=CURTAILMENT_COLUMNS,
    source="solar",
)
GENERATION = Dataset(
    name="ons.generation",
    table="generation_hourly",
    folder="geracao_usina_2_ho",
    file_prefix="GERACAO_USINA-2",
    required_columns=("din_instante", "id_ons", "nom_usina", "val_geracao"),
    sample_hours=1.0,
)
AVAILABILITY = Dataset(
    name="ons.availability",
    table="availability_hourly",
    folder="disponibilidade_usina_ho",
    file_prefix="DISPONIBILIDADE_USINA",
    required_columns=(
        "din_instante",
        "id_ons",
        "val_potenciainstalada",
        "val_dispoperacional",
        "val_dispsincronizada",
    ),
    sample_hours=1.0,
)
CAPACITY_FACTOR = Dataset(
    name="ons.capacity_factor",
    table="capacity_factor_daily",
    folder="fator_capacidade_2_di",
    file_prefix="FATOR_CAPACIDADE",
    required_columns=(
        "din_instante",
        "id_ons",
        "ceg",
        "val_capacidadeinstalada",
        "val_fatorcapacidade",
    ),
    annual=True,
    sample_hours=24.0,
)

CURTAILMENT_DATASETS = (WIND, SOLAR)
MART_DATASETS = (WIND, SOLAR, GENERATION)
REGISTERED_DATASETS = (*MART_DATASETS, AVAILABILITY, CAPACITY_FACTOR)


def resolve_datasets(sources: Iterable[Dataset | str]) -> tuple[Dataset, ...]:
    """Resolve registered names to datasets and deduplicate; ``Dataset`` instances pass through."""
    datasets_by_name = {dataset.name: dataset for dataset in REGISTERED_DATASETS}
    datasets = [datasets_by_name.get(source, source) for source in sources]
    if unknown_names := [
        dataset for dataset in datasets if not isinstance(dataset, Dataset)
    ]:
        raise UnknownDatasetError(
            f"no dataset {', '.join(unknown_names)}; choose from {list(datasets_by_name)}"
        )
    return tuple(dict.fromkeys(datasets))


def list_trailing_months(end: str | None, count: int) -> list[str]:
    """List ``count`` months through ``end`` (``YYYY-MM``, default current month), newest first."""
    end_date = datetime.strptime(end, "%Y-%m") if end else date.today()
    end_index = end_date.year * 12 + end_date.month - 1
    return [
        f"{i // 12:04d}-{i % 12 + 1:02d}"
        for i in range(end_index, end_index - count, -1)
    ]


def describe_datasets(spark: SparkSession, datasets: Iterable[Dataset]) -> DataFrame:
    """Return one row per dataset with the metadata needed to validate and read its files."""
    return create_small_dataframe(
        spark,
        [{"dataset": dataset.name, **vars(dataset)} for dataset in datasets],
        "dataset string, delimiter string, required_columns array<string>, sample_hours double",
    )


def list_expected_files(
    spark: SparkSession, datasets: Iterable[Dataset], months: list[str]
) -> DataFrame:
    """Return one row per file expected when loading ``months``."""
    rows = [
        {
            "dataset": dataset.name,
            "file_period": period,
            "file_name": dataset.file_name(period),
        }
        for dataset in datasets
        for period in dataset.periods(months)
    ]
    return create_small_dataframe(
        spark, rows, "dataset string, file_period string, file_name string"
    )
