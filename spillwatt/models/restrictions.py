"""Day-ahead forecast of the probability that a plant is restricted in a given half hour.

Restrictions are periodic: oversupply occurs at midday and at weekends, and local limits at
plant-specific hours. The model is a hierarchy of restriction rates, from the global rate down to
one plant at one hour. Each level is smoothed towards its parent with a few pseudo-counts, so plants
with sparse history are shrunk towards their region and a new plant gets its region's forecast.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.periods import from_epoch_seconds, is_weekend
from spillwatt.models.evaluation import Evaluation, mean_squared_error
from spillwatt.operators.samples import (
    PLANT_KEYS,
    filter_identified,
    aggregate_hourly_series,
    timed,
)
from spillwatt.session import materialize

_SMOOTHING_LEVELS = (
    ["source", "hour"],
    ["source", "hour", "region"],
    ["source", "hour", "id_ons"],
)
_FEATURE_KEYS = [*PLANT_KEYS, "region", "hour", "weekend"]


def _build_cases(samples: DataFrame, start: date) -> DataFrame:
    """Return one row per plant and timestamp. Each day is shuffled and stored as two bitmasks."""
    daily_masks = aggregate_hourly_series(
        timed(filter_identified(samples)),
        PLANT_KEYS,
        F.expr("bit_or(hour_bit) AS sampled"),
        F.expr("bit_or(if(cod_razaorestricao <> '', hour_bit, 0)) AS hit"),
        # Region is categorical; hashing it avoids a sort-based aggregation.
        F.expr(
            "zeroifnull(max(nvl2(id_subsistema, xxhash64(id_subsistema), NULL))) AS region"
        ),
    )
    is_training = F.expr(f"sample_time < TIMESTAMP_NTZ'{start}'")
    return (
        materialize(
            daily_masks.withColumns(
                {"training": is_training, "weekend": is_weekend("sample_time")}
            )
        )
        .withColumn("hour", F.expr("explode(sequence(0, 23))"))
        .where("getbit(sampled, hour) = 1")
        .withColumn("restricted", F.expr("getbit(hit, hour) = 1"))
        .withColumn("sample_time", from_epoch_seconds(F.expr("series + hour * 3600")))
    )


def _sum_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.expr("sum(hits) AS hits"), F.expr("sum(seen) AS seen")
    )


def _weekend_odds_ratios(counts: DataFrame, prior_cases: float) -> DataFrame:
    """Return weekend and weekday restriction odds relative to all days, per source and hour."""
    keys = ["source", "hour", "weekend"]
    window = "OVER (PARTITION BY source, hour)"
    return (
        _sum_counts(counts, keys)
        .selectExpr(
            "*", f"(sum(hits) {window} + 0.5D) / (sum(seen) {window} + 1) AS usual"
        )
        .selectExpr(
            "*", f"(hits + {prior_cases} * usual) / (seen + {prior_cases}) AS share"
        )
        .selectExpr(*keys, "share / (1 - share) * (1 - usual) / usual AS odds")
    )


def _chances(counts: DataFrame, prior_cases: float) -> DataFrame:
    """Estimate a probability per feature combination from its ``hits`` and ``seen`` counts."""
    base_rate = F.lit(
        counts.selectExpr("ifnull(try_divide(sum(hits), sum(seen)), 0.5D)").first()[0]
    )
    rates = counts.select(*_FEATURE_KEYS).withColumns(
        {"constant": base_rate, "p": base_rate}
    )
    smoothed_rate = F.expr(f"(hits + {prior_cases} * p) / (seen + {prior_cases})")
    for keys in _SMOOTHING_LEVELS:
        level_df = rates.join(_sum_counts(counts, keys), keys)
        rates = level_df.withColumn("p", smoothed_rate).drop("hits", "seen")
    odds_ratios = _weekend_odds_ratios(counts, prior_cases)
    return rates.join(odds_ratios, ["source", "hour", "weekend"]).selectExpr(
        *_FEATURE_KEYS, "p * odds / (p * odds + (1 - p)) AS probability", "constant"
    )


def forecast(samples: DataFrame, start: date, prior_cases: float = 4) -> DataFrame:
    """Train on the cases before ``start`` and forecast all cases from that date on.

    A case is a (plant, timestamp) pair. The result includes ``restricted``, its ``probability``
    and the ``constant`` baseline, which is the restriction rate over all training cases.
    """
    cases = _build_cases(samples, start)
    counts = cases.groupBy(*_FEATURE_KEYS).agg(
        F.expr("count_if(training AND restricted) AS hits"),
        F.expr("count_if(training) AS seen"),
    )
    probabilities = _chances(materialize(counts), prior_cases)
    # Spark only knows the size of the cases before the explode; putting them on the left of a
    # left join prevents them from being broadcast.
    scored_df = cases.where("NOT training").join(probabilities, _FEATURE_KEYS, "left")
    return scored_df.select(
        *PLANT_KEYS, "sample_time", "restricted", "probability", "constant"
    )


def evaluate(forecasts: DataFrame) -> Evaluation:
    """Compare the mean squared error of the forecast with that of the constant baseline."""
    return mean_squared_error(forecasts, "restricted", "probability", "constant")
