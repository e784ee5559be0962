"""Estimate a plant's potential output from its history and the current output of nearby plants.

Nearby plants have similar weather. A plant's estimate is its mean reference output over the
training period times the *yield* of its peers at that timestamp: their reference output divided by
their training means. Peers in the same state carry the most weight, then those in the region, then
all with the same source. With no peers, it falls back to the average yield for that half-hour slot.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.numeric import exact_sum, safe_divide
from spillwatt.functions.parsing import number
from spillwatt.functions.periods import half_hour_slot
from spillwatt.models.evaluation import Evaluation, mean_absolute_error
from spillwatt.operators.joins import broadcast_if_small
from spillwatt.operators.samples import PLANT_KEYS, filter_identified, timed
from spillwatt.session import materialize

_GEOGRAPHIC_LEVELS = ([], ["region"], ["state"])


def _build_cases(samples: DataFrame) -> DataFrame:
    return (
        timed(filter_identified(samples))
        .groupBy(*PLANT_KEYS, "sample_time")
        .agg(
            F.avg(number("val_geracaoreferencia")).alias("reference_mw"),
            # Region and state are categorical; hashing them avoids a sort-based aggregation.
            F.expr("max(nvl2(id_subsistema, xxhash64(id_subsistema), NULL)) AS region"),
            F.expr("max(nvl2(id_estado, xxhash64(id_estado), NULL)) AS state"),
        )
    )


def _fit_baselines(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-plant means, and the average yield and plant size per source and half hour."""
    slot_totals = materialize(
        training.where("reference_mw IS NOT NULL")
        .groupBy(*PLANT_KEYS, "slot")
        .agg(exact_sum("reference_mw").alias("mw"), F.expr("count(*) AS seen"))
    )
    mean_mw = (exact_sum("mw") / F.sum("seen")).alias("plant_mean_mw")
    plant_means = materialize(slot_totals.groupBy(*PLANT_KEYS).agg(mean_mw))
    expected_mw = F.expr("sum(plant_mean_mw * seen)")
    slot_averages = (
        slot_totals.join(plant_means, PLANT_KEYS)
        .groupBy("source", "slot")
        .agg(
            safe_divide(F.sum("mw"), expected_mw).alias("yield"),
            F.expr("avg(plant_mean_mw) AS usual_mw"),
        )
    )
    # Slot averages are safe to broadcast: 48 rows per source, regardless of the number of plants.
    return broadcast_if_small(plant_means, 128), F.broadcast(slot_averages)


def estimate(samples: DataFrame, start: date, prior_mw: float = 5) -> DataFrame:
    """Train on the cases before ``start`` and estimate output for all cases from that date on.

    A case is a (plant, timestamp) pair. A plant's own readings after the training period never leak
    into its ``estimate_mw``, so it is an independent check on the operator's ``reference_mw``. The
    parent geographic level's yield acts as a prior weighted as ``prior_mw`` of closer peers.
    ``plant_mean_mw`` is null for a plant without history.
    """
    cases = materialize(_build_cases(samples)).withColumn(
        "slot", half_hour_slot("sample_time")
    )
    is_holdout = F.expr(f"sample_time >= TIMESTAMP_NTZ'{start}'")
    plant_means, slot_averages = _fit_baselines(cases.where(~is_holdout))

    # Round to whole watts so that subtracting a plant's own contribution from a total is exact.
    is_peer = "reference_mw IS NOT NULL AND plant_mean_mw > 0"
    holdout_df = (
        cases.where(is_holdout)
        .join(plant_means, PLANT_KEYS, "left")
        .selectExpr(
            "*",
            f"if({is_peer}, rint(reference_mw * 1e6), 0) AS own_now",
            f"if({is_peer}, rint(plant_mean_mw * 1e6), 0) AS own_mean",
        )
    )
    location_totals = materialize(
        holdout_df.groupBy("source", "sample_time", "region", "state").agg(
            F.expr("sum(own_now) AS all_now"), F.expr("sum(own_mean) AS all_mean")
        )
    )

    scored_df = holdout_df.join(slot_averages, ["source", "slot"], "left").fillna(
        {"yield": 1.0}
    )
    prior = f"{prior_mw * 1e6}D"
    peer_yield = F.expr(
        f"(all_now - own_now + {prior} * yield) / (all_mean - own_mean + {prior})"
    )
    for level_keys in _GEOGRAPHIC_LEVELS:
        keys = ["source", "sample_time", *level_keys]
        totals = location_totals.groupBy(*keys).agg(
            F.expr("sum(all_now) AS all_now"), F.expr("sum(all_mean) AS all_mean")
        )
        scored_df = scored_df.join(totals, keys, "left").withColumn(
            "yield", F.coalesce(peer_yield, "yield")
        )
        scored_df = scored_df.drop("all_now", "all_mean")
    return scored_df.selectExpr(
        *PLANT_KEYS,
        "sample_time",
        "reference_mw",
        "greatest(coalesce(plant_mean_mw, usual_mw) * yield, 0D) AS estimate_mw",
        "plant_mean_mw",
    )


def evaluate(estimates: DataFrame) -> Evaluation:
    """Compare the mean absolute error of the estimates with that of each plant's training mean."""
    return mean_absolute_error(
        estimates, "reference_mw", "estimate_mw", "plant_mean_mw"
    )
