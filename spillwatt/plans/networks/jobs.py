"""Graph analysis jobs for plant codes and joint ownership."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spillwatt.operators import networks
from spillwatt.plans.credit.jobs import AS_OF, material_fact_flags, read_borrowers
from spillwatt.plans.registers.jobs import read_stakes
from spillwatt.plans.samples.jobs import read_samples
from spillwatt.sources.tables import Tables


def plant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve plant identities across changes of operator ID and regulator code."""
    generation_df = Tables(spark, data_dir)["generation_hourly"].select("id_ons", "ceg")
    curtailment_df = read_samples(spark, data_dir).select("id_ons", "ceg")
    return networks.group_linked_plant_ids(curtailment_df.union(generation_df))


def owner_groups(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Group companies linked by jointly owned plants and sum each group's bond debt."""
    borrowers_df = read_borrowers(spark, data_dir, as_of)
    return networks.group_linked_owners(read_stakes(spark, data_dir), borrowers_df)


def distress_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's joint ownership graph distance to an owner that disclosed a default."""
    distressed_df = material_fact_flags(spark, data_dir).where("defaulted")
    return networks.compute_distress_distance(
        read_stakes(spark, data_dir), distressed_df
    )
