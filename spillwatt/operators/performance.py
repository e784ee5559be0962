"""Plant performance: generation mix, capacity factor, availability and the extended mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.energy import generation_mw
from spillwatt.functions.labels import fill_unknown
from spillwatt.functions.numeric import exact_sum, safe_divide, round_half_up
from spillwatt.functions.parsing import number, parse_plant_code
from spillwatt.operators import mart
from spillwatt.operators.joins import join_lookup
from spillwatt.operators.samples import (
    PLANT_KEYS,
    filter_identified,
    aggregate_hourly_series,
    aggregate_by_month,
    strictly_timed,
    timed,
)
from spillwatt.session import materialize
from spillwatt.sources.datasets import GENERATION

EXTENDED_MEASURES = ("capacity_factor", "availability", "revenue", "lost_revenue")

_POWER_COLUMNS = {
    "installed": "val_potenciainstalada",
    "operational": "val_dispoperacional",
    "connected": "val_dispsincronizada",
}
_VALID_SAMPLE_CONDITION = (
    "installed > 0 AND operational IS NOT NULL AND connected IS NOT NULL"
)


def compute_generation_mix(generation: DataFrame) -> DataFrame:
    """Compute each technology's generation, plant count and share per subsystem and month."""
    keys = [
        fill_unknown("id_subsistema").alias("subsystem"),
        fill_unknown("nom_tipousina").alias("technology"),
    ]
    mix = aggregate_by_month(
        timed(generation),
        keys,
        round_half_up(exact_sum(generation_mw() * GENERATION.sample_hours), 3).alias(
            "generation_mwh"
        ),
        F.expr("count(DISTINCT nullif(id_ons, '')) AS plants"),
    )
    total = round_half_up(
        F.expr("sum(generation_mwh) OVER (PARTITION BY subsystem, month)"), 3
    )
    share = safe_divide("generation_mwh", total).alias("share")
    return mix.select(
        "subsystem", "month", "technology", "generation_mwh", "plants", share
    )


def _aggregate_daily_generation(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``mwh`` per key and day, with a bitmask of the ``hours`` that have a valid reading."""
    return aggregate_hourly_series(
        readings.withColumn("mwh", number("val_geracao") * GENERATION.sample_hours),
        keys,
        F.expr("bit_or(hour_bit) FILTER (WHERE mwh IS NOT NULL) AS hours"),
        exact_sum("mwh").alias("mwh"),
    )


def compute_capacity_factors(generation: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute each registered plant's monthly capacity factor over its reported hours."""
    readings = timed(generation.where(parse_plant_code().isNotNull()))
    return _compute_capacity_factors_from_daily(
        _aggregate_daily_generation(readings, ["ceg"]), plants
    )


def _compute_capacity_factors_from_daily(
    daily_generation: DataFrame, plants: DataFrame
) -> DataFrame:
    monthly_generation = aggregate_by_month(
        daily_generation.where("hours IS NOT NULL"),
        ["ceg"],
        round_half_up(exact_sum("mwh"), 3).alias("generation_mwh"),
        F.expr("sum(bit_count(hours)) AS reported_hours"),
    )
    potential_mwh = F.expr("double(capacity_mw * reported_hours)")
    return (
        monthly_generation.join(plants.select("ceg", "capacity_mw"), "ceg")
        .withColumn("capacity_factor", safe_divide("generation_mwh", potential_mwh))
        .selectExpr("*", "capacity_factor BETWEEN 0 AND 1 AS in_range")
    )


def _parse_power_columns(availability_samples: DataFrame) -> DataFrame:
    power_cols = {
        name: number(source_col) for name, source_col in _POWER_COLUMNS.items()
    }
    return timed(filter_identified(availability_samples)).withColumns(power_cols)


def compute_availability(availability_samples: DataFrame) -> DataFrame:
    """Compute availability, synchronized share and outage hours per plant and month.

    Both ratios are relative to installed capacity. A sample is valid if it has all three power
    measures and positive installed capacity. An outage hour has valid samples, none of which
    reports positive operational capacity.
    """
    daily_totals = aggregate_hourly_series(
        _parse_power_columns(availability_samples),
        ["id_ons"],
        F.expr("count(*) AS samples"),
        F.expr(f"count_if({_VALID_SAMPLE_CONDITION}) AS usable_samples"),
        F.expr(f"bit_or(if({_VALID_SAMPLE_CONDITION}, hour_bit, 0)) AS reported"),
        F.expr(
            f"bit_or(if({_VALID_SAMPLE_CONDITION} AND operational > 0, hour_bit, 0)) AS running"
        ),
        *(
            F.expr(f"sum({name}) FILTER (WHERE {_VALID_SAMPLE_CONDITION}) AS {name}")
            for name in _POWER_COLUMNS
        ),
    )
    return aggregate_by_month(
        daily_totals,
        ["id_ons"],
        F.expr("sum(samples) AS samples"),
        F.expr("sum(usable_samples) AS usable_samples"),
        F.expr("sum(operational) / sum(installed) AS availability"),
        F.expr("sum(connected) / sum(installed) AS synchronized_share"),
        F.expr("sum(bit_count(reported & ~running)) AS outage_hours"),
    )


def compute_fleet_performance(
    generation: DataFrame,
    availability_samples: DataFrame,
    plants: DataFrame,
    stakes: DataFrame,
) -> DataFrame:
    """Compute monthly capacity, generation, capacity factor and availability by owner and type.

    Each plant that reported generation is attributed to its current owners, weighted by stake.
    Capacity and capacity factor only include plants with a positive capacity.
    """
    monthly_power = aggregate_by_month(
        _parse_power_columns(availability_samples),
        ["ceg"],
        *(
            F.expr(f"sum({name}) FILTER (WHERE {_VALID_SAMPLE_CONDITION}) AS {name}")
            for name in _POWER_COLUMNS
        ),
    )
    plant_types = plants.select("ceg", fill_unknown("plant_type").alias("plant_type"))
    monthly_metrics = join_lookup(
        compute_capacity_factors(generation, plants),
        monthly_power,
        ["ceg", "month"],
        "left",
    )

    def weighted_sum_sql(value_sql: str, condition: str = "true") -> str:
        return f"sum(double({value_sql}) * double(ownership_pct) / 100) FILTER (WHERE {condition})"

    has_capacity = "capacity_mw > 0"
    actual_mwh_sql = weighted_sum_sql("generation_mwh", has_capacity)
    potential_mwh_sql = weighted_sum_sql("capacity_mw * reported_hours", has_capacity)
    return (
        join_lookup(stakes, monthly_metrics.join(plant_types, "ceg"), ["ceg"])
        .groupBy("cnpj", "plant_type", "month")
        .agg(
            F.expr("count(*) AS plants"),
            F.expr(
                f"zeroifnull({weighted_sum_sql('capacity_mw', has_capacity)}) AS owned_mw"
            ),
            F.expr(f"{weighted_sum_sql('generation_mwh')} AS generation_mwh"),
            F.expr(f"{actual_mwh_sql} / {potential_mwh_sql} AS capacity_factor"),
            F.expr(
                f"{weighted_sum_sql('operational')} / {weighted_sum_sql('installed')} AS availability"
            ),
        )
    )


def metered_days(generation: DataFrame) -> DataFrame:
    """Materialize daily generation by plant ID and code, so one scan serves rollups by either."""
    return materialize(
        _aggregate_daily_generation(strictly_timed(generation), ["id_ons", "ceg"])
    )


def build_extended_mart(
    revenue_mart: DataFrame,
    matches: DataFrame,
    plants: DataFrame,
    daily_generation: DataFrame,
    availability_samples: DataFrame,
) -> DataFrame:
    """Add metered generation, registry code, capacity factor and availability to the revenue mart.

    ``daily_generation`` is the output of :func:`metered_days`.
    """
    generation_totals = aggregate_by_month(
        daily_generation,
        ["id_ons"],
        F.zeroifnull(exact_sum("mwh")).alias("generation_mwh"),
    )
    daily_by_code = daily_generation.groupBy("ceg", "sample_time").agg(
        F.expr("bit_or(hours) AS hours"), exact_sum("mwh").alias("mwh")
    )
    join_keys = ["registry_ceg", "month"]
    capacity_factors = _compute_capacity_factors_from_daily(
        daily_by_code, plants
    ).withColumnRenamed("ceg", "registry_ceg")
    availability = compute_availability(availability_samples).select(
        "id_ons", "month", "availability"
    )
    enriched = join_lookup(
        mart.attach_generation(revenue_mart, generation_totals),
        availability,
        ["id_ons", "month"],
        "left",
    )
    enriched = enriched.join(matches, PLANT_KEYS, "left")
    return join_lookup(
        enriched,
        capacity_factors.select(*join_keys, "capacity_factor"),
        join_keys,
        "left",
    )
