"""The subsystem and date dimensions, with sample coverage counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.periods import is_weekend, month_label
from spillwatt.operators.samples import timed


def build_subsystem_dimension(samples: DataFrame, plants: DataFrame) -> DataFrame:
    """Build one row per grid subsystem found in the samples or the plant registry.

    Each subsystem takes its most frequent name in the samples, with ties broken lexicographically.
    """
    sample_stats = (
        samples.groupBy(F.expr("id_subsistema AS subsystem"), "nom_subsistema")
        .count()
        .groupBy("subsystem")
        .agg(
            F.expr("""min_by(nom_subsistema, struct(-count, nom_subsistema))
                   FILTER (WHERE nom_subsistema <> '') AS subsystem_name"""),
            F.expr("sum(count) AS samples"),
        )
    )
    registry_stats = plants.groupBy("subsystem").agg(
        F.expr("count(*) AS registered_plants"),
        F.expr("sum(capacity_mw) AS capacity_mw"),
    )
    subsystems = sample_stats.join(registry_stats, "subsystem", "full").where(
        "subsystem <> ''"
    )
    return subsystems.fillna(0, ["samples", "registered_plants"])


def build_date_dimension(samples: DataFrame) -> DataFrame:
    """Build a date spine from the first to the last sample, with daily sample and plant counts.

    Days without samples have counts of 0.
    """
    daily_counts = (
        timed(samples)
        .groupBy(F.to_date("sample_time").alias("sampled"))
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("count(DISTINCT nullif(id_ons, '')) AS plants"),
        )
    )
    # Fill the gap after each sampled day. The unpartitioned window sorts only one row per day.
    span_sql = (
        "ifnull(datediff(lead(sampled) OVER (ORDER BY sampled), sampled), 1) AS span"
    )
    date_spine = (
        daily_counts.selectExpr("*", span_sql)
        .selectExpr("*", "explode(sequence(0, span - 1)) AS offset")
        .withColumn("day", F.date_add("sampled", "offset"))
    )
    return date_spine.select(
        "day",
        month_label("day").alias("month"),
        F.quarter("day").alias("quarter"),
        is_weekend("day").alias("weekend"),
        F.expr("if(day = sampled, samples, 0) AS samples"),
        F.expr("if(day = sampled, plants, 0) AS plants"),
    )
