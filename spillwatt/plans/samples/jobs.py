"""Jobs that union, parse or filter staged samples."""

from pyspark.sql import DataFrame, SparkSession

from spillwatt.functions.energy import OPERATOR_COLUMNS, MeasureColumns
from spillwatt.operators import samples
from spillwatt.sources.tables import Tables
from spillwatt.warehouse.layout import Warehouse


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read wind and solar samples from the input tables in the schema the operators expect."""
    return samples.read_curtailment_samples(Tables(spark, data_dir))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union wind and solar samples by column name, leaving their values unchanged."""
    return read_samples(spark, data_dir).selectExpr("source", *samples.SAMPLE_COLUMNS)


def identified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples with a plant ID; only these are included in the mart."""
    identified_df = samples.filter_identified(read_samples(spark, data_dir))
    return identified_df.select("source", "id_ons", "din_instante", "file_period")


def restricted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples with a restriction reason; only these can have curtailed energy."""
    restricted_df = samples.filter_restricted(read_samples(spark, data_dir))
    return restricted_df.select(
        "source", "id_ons", "din_instante", "cod_razaorestricao", "dsc_restricao"
    )


def lenient_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sample's actual and potential power, tolerating malformed values."""
    return samples.measures(read_samples(spark, data_dir))


def curtailed_energy(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    sample_hours: float | None = None,
    columns: MeasureColumns = OPERATOR_COLUMNS,
) -> DataFrame:
    """Write and return the fact table of curtailed energy per restricted sample."""
    facts_df = samples.build_restriction_facts(
        read_samples(spark, data_dir), sample_hours, columns
    )
    return Warehouse(spark, warehouse).table("fact_curtailment_hh").overwrite(facts_df)
