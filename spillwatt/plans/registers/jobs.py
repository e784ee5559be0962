"""Jobs that maintain the dimensions and resolve other tables against them."""

from pyspark.sql import DataFrame, SparkSession

from spillwatt.functions.parsing import parse_company_id, parse_plant_code
from spillwatt.operators import companies, coverage, plants
from spillwatt.plans.samples.jobs import read_samples
from spillwatt.sources.tables import Tables
from spillwatt.warehouse.dimensions import upsert_plants
from spillwatt.warehouse.layout import Warehouse

_TABLES_WITH_PLANT_CODES = (
    "curtailment_wind",
    "curtailment_solar",
    "generation_hourly",
    "availability_hourly",
    "plant_owners",
)


def read_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current registry record for each plant code from the input tables."""
    return plants.get_current_plants(Tables(spark, data_dir)["plant_registry"])


def read_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read companies' current ownership stakes in plants from the input tables."""
    return companies.get_current_stakes(Tables(spark, data_dir)["plant_owners"])


def read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension from the input tables."""
    tables = Tables(spark, data_dir)
    return companies.build_company_dimension(
        tables["plant_owners"], tables["company_filings"]
    )


def dim_plant(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert registry records into the plant dimension and return it."""
    return upsert_plants(
        Warehouse(spark, warehouse), Tables(spark, data_dir)["plant_registry"]
    )


def dim_company(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the company dimension built from ownership records and market filings."""
    table = Warehouse(spark, warehouse).table("dim_company")
    return table.overwrite(read_companies(spark, data_dir))


def dim_subsystem(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the subsystem dimension: names, sample counts and registered capacity."""
    subsystems_df = coverage.build_subsystem_dimension(
        read_samples(spark, data_dir), read_plants(spark, data_dir)
    )
    return Warehouse(spark, warehouse).table("dim_subsystem").overwrite(subsystems_df)


def dim_date(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the date dimension for the sampled range, including days with no samples."""
    dates_df = coverage.build_date_dimension(read_samples(spark, data_dir))
    return Warehouse(spark, warehouse).table("dim_date").overwrite(dates_df)


def plant_owner_bridge(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the plant-owner bridge table, flagging inconsistent stake totals."""
    bridge_df = companies.build_owner_bridge(Tables(spark, data_dir)["plant_owners"])
    return Warehouse(spark, warehouse).table("bridge_plant_owner").overwrite(bridge_df)


def plant_attribute_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the change history of each plant's name, regulator code and state."""
    history_df = plants.build_attribute_history(read_samples(spark, data_dir))
    return Warehouse(spark, warehouse).table("dim_plant_history").overwrite(history_df)


def resolve_registry_matches(samples_df: DataFrame, data_dir: str) -> DataFrame:
    """Match the plants in raw or aggregated samples to the input plant registry."""
    registry_df = read_plants(samples_df.sparkSession, data_dir)
    return plants.match_to_registry(samples_df, registry_df).drop("uf", "plain")


def plant_registry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the operator's plants to the regulator's registry and report the match method."""
    return resolve_registry_matches(read_samples(spark, data_dir), data_dir)


def plant_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most similar registry records for plants unmatched by code or name."""
    registry_df = read_plants(spark, data_dir)
    matches_df = plants.match_to_registry(read_samples(spark, data_dir), registry_df)
    return plants.find_name_candidates(matches_df, registry_df)


def referential_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plant codes and bond issuer IDs that are missing from their dimensions."""
    tables = Tables(spark, data_dir)
    orphan_codes_df = companies.find_orphan_keys(
        {name: tables[name] for name in _TABLES_WITH_PLANT_CODES},
        parse_plant_code(),
        read_plants(spark, data_dir).select("ceg"),
    )
    orphan_issuers_df = companies.find_orphan_keys(
        {"debenture_offers": tables["debenture_offers"]},
        parse_company_id(),
        read_companies(spark, data_dir).select("cnpj"),
    )
    return orphan_codes_df.union(orphan_issuers_df)
