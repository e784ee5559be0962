"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.labels import fill_unknown
from spillwatt.operators.samples import (
    filter_identified,
    aggregate_by_month,
    filter_restricted,
    timed,
    with_energy,
)


def estimate_curtailment_quantiles(
    samples: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of curtailed power per source and region.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    curtailed_mw = F.expr("curtailed_mwh / sample_hours")
    quantiles = F.percentile_approx(
        curtailed_mw, [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        with_energy(filter_restricted(samples))
        .groupBy("source", fill_unknown("id_subsistema").alias("subsystem"))
        .agg(F.expr("count(*) AS samples"), quantiles.alias("mw"))
        .selectExpr(
            "* EXCEPT (mw)", "mw[0] AS p50_mw", "mw[1] AS p90_mw", "mw[2] AS p99_mw"
        )
    )


def build_plant_sketches(samples: DataFrame, precision: int = 14) -> DataFrame:
    """Count restricted samples and build a HyperLogLog ``sketch`` of plants per reason and month.

    A sketch takes at most ``2 ** precision`` bytes; the default has an error below one percent.
    """
    restricted = timed(filter_identified(filter_restricted(samples))).withColumnRenamed(
        "cod_razaorestricao", "reason"
    )
    # Pre-aggregate per plant so the raw samples go through a code-generated hash aggregate.
    counts_by_plant = aggregate_by_month(
        restricted, ["reason", "id_ons"], F.expr("count(*) AS samples")
    )
    return counts_by_plant.groupBy("reason", "month").agg(
        F.expr("sum(samples) AS restricted_samples"),
        F.hll_sketch_agg("id_ons", precision).alias("sketch"),
    )


def estimate_restricted_plant_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct plants per reason, by month and over ``all`` months."""
    expanded = sketches.withColumn("month", F.expr("explode(array(month, 'all'))"))
    return expanded.groupBy("reason", "month").agg(
        F.expr("sum(restricted_samples) AS restricted_samples"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS plants"),
    )
