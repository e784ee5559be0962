"""Market prices, grid conditions and the valuation of generated and curtailed energy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.energy import generation_mw
from spillwatt.functions.numeric import exact_sum, safe_divide, round_half_up
from spillwatt.functions.parsing import number
from spillwatt.functions.periods import to_epoch_seconds, hour_start
from spillwatt.operators.joins import join_lookup, union_by_name
from spillwatt.operators.mart import finalize_measures, energy_agg_exprs
from spillwatt.operators.samples import (
    IDENTITY_COLUMNS,
    PLANT_KEYS,
    filter_identified,
    aggregate_by_month,
    filter_restricted,
    timed,
    with_energy,
)
from spillwatt.session import materialize
from spillwatt.sources.datasets import GENERATION

# Maps each series name to the output column for its daily mean.
_DAILY_MEAN_COLUMNS = {
    "load": "load_mw",
    "ear": "stored_pct",
    "ena": "inflow_mw",
    "cmo": "marginal_cost",
}


def clean_series(series: DataFrame) -> DataFrame:
    """Parse ``sample_time`` and ``value``, keeping rows that have both and a subsystem."""
    parsed = timed(series).withColumn("value", number("val_medida"))
    return parsed.where("id_subsistema IS NOT NULL AND value IS NOT NULL")


def get_prices(series: DataFrame, series_name: str) -> DataFrame:
    """Return one ``price`` per subsystem and timestamp from a series, averaging duplicates."""
    quotes = clean_series(series.where(F.col("series_name") == series_name))
    return quotes.groupBy("id_subsistema", "sample_time").agg(
        F.expr("avg(value) AS price")
    )


def _with_energy_and_price(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Add energy columns and the subsystem's marginal cost as ``price`` (null if unknown)."""
    marginal_costs = get_prices(series, "cmo")
    return join_lookup(
        with_energy(samples), marginal_costs, ["id_subsistema", "sample_time"], "left"
    )


def _revenue_agg_exprs() -> list[Column]:
    return [
        F.expr("zeroifnull(sum(gen_observed_mwh * price)) AS revenue"),
        F.expr("zeroifnull(sum(curtailed_mwh * price)) AS lost_revenue"),
    ]


def compute_plant_revenue(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Compute revenue and lost revenue at the marginal cost per plant, source and month."""
    return aggregate_by_month(
        _with_energy_and_price(timed(filter_identified(samples)), series),
        ["id_ons", "source"],
        F.expr("count(*) AS samples"),
        F.expr("count_if(price IS NULL) AS unpriced_samples"),
        *_revenue_agg_exprs(),
    )


def aggregate_revenue_totals(
    samples: DataFrame, series: DataFrame, period: Column, *extra_keys: str
) -> DataFrame:
    """Materialize energy and revenue totals per plant, ``period`` and ``extra_keys`` in one scan.

    The samples need a nullable ``sample_time``, which is replaced by the period's first day. Name,
    code and state remain grouping keys, so plants can be resolved without rescanning the samples.
    """
    priced_samples = _with_energy_and_price(filter_identified(samples), series)
    keys = [*PLANT_KEYS, *IDENTITY_COLUMNS, period.alias("sample_time"), *extra_keys]
    return materialize(
        priced_samples.groupBy(*keys).agg(*energy_agg_exprs(), *_revenue_agg_exprs())
    )


def aggregate_plant_monthly_revenue(
    totals: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Roll up :func:`aggregate_revenue_totals` to monthly energy, curtailment rate and revenue.

    Revenue only includes rows with a non-null ``sample_time``.
    """
    revenue_aggs = [
        F.expr(f"sum({name}) FILTER (WHERE sample_time IS NOT NULL) AS {name}")
        for name in ("revenue", "lost_revenue")
    ]
    return finalize_measures(
        aggregate_by_month(
            totals,
            ["id_ons", "source"],
            *energy_agg_exprs(),
            *revenue_aggs,
            *extra_aggs,
        )
    )


def aggregate_by_price_band(
    samples: DataFrame, series: DataFrame, upper_bounds: Sequence[float] = (0, 100, 300)
) -> DataFrame:
    """Aggregate curtailment by source, reason and marginal cost band.

    Curtailment at low prices loses little revenue. ``band`` is labeled with the first of the
    ascending ``upper_bounds`` that the price does not exceed.
    """
    when_clauses = " ".join(
        f"WHEN price <= {bound} THEN 'up to {bound}'" for bound in upper_bounds
    )
    band_sql = f"CASE WHEN price IS NULL THEN 'unpriced' {when_clauses} ELSE 'over {upper_bounds[-1]}' END AS band"
    return (
        _with_energy_and_price(timed(filter_restricted(samples)), series)
        .groupBy("source", F.expr("cod_razaorestricao AS reason"), F.expr(band_sql))
        .agg(
            F.expr("count(*) AS restricted_samples"),
            F.expr("sum(curtailed_mwh) AS curtailed_mwh"),
            F.expr("sum(curtailed_mwh * price) AS lost_revenue"),
        )
    )


def compute_settlement_revenue(
    generation: DataFrame, series: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """Value generation at the subsystem's latest settlement price, up to ``max_age_hours`` old.

    The as-of join is implemented as an equi-join on subsystem and hour. Each quote is exploded into
    the hourly buckets it could cover and expires at the next quote in the bucket, so a sample
    matches at most one quote. The samples themselves are never sorted.
    """
    expiry_sql = f"quoted_at + {max_age_hours * 3600}"
    next_quote_sql = (
        "lead(quoted_at) OVER (PARTITION BY region, hour ORDER BY quoted_at)"
    )
    price_intervals = (
        get_prices(series, "pld")
        .withColumn("quoted_at", to_epoch_seconds("sample_time"))
        .selectExpr(
            "id_subsistema AS region",
            "quoted_at",
            "price",
            f"explode(sequence(floor(quoted_at / 3600), floor(({expiry_sql}) / 3600))) AS hour",
        )
        .selectExpr("*", f"least({expiry_sql}, {next_quote_sql} - 1) AS valid_until")
    )
    join_condition = F.expr(
        """id_subsistema = region AND floor(sampled_at / 3600) = hour
           AND sampled_at BETWEEN quoted_at AND valid_until"""
    )
    readings = (
        timed(filter_identified(generation))
        .withColumn("sampled_at", to_epoch_seconds("sample_time"))
        .withColumn("mwh", generation_mw() * GENERATION.sample_hours)
    )
    totals = aggregate_by_month(
        readings.join(price_intervals, join_condition, "left"),
        ["id_ons"],
        F.expr("count(*) AS samples"),
        F.expr("count_if(price IS NULL) AS unpriced_samples"),
        round_half_up(exact_sum(F.expr("if(price IS NULL, 0, mwh)")), 3).alias(
            "priced_mwh"
        ),
        F.expr("zeroifnull(sum(mwh * price)) AS revenue"),
    )
    return totals.withColumn("capture_price", safe_divide("revenue", "priced_mwh"))


def _attribute_readings_to_subsystems(series: DataFrame) -> DataFrame:
    """Attribute each reading to its reporting subsystem, flagged as ``own``.

    An interchange reading also produces a negated row for the destination subsystem.
    """
    readings = (
        clean_series(series)
        .groupBy("series_name", "id_subsistema", "id_destino", "sample_time")
        .agg(F.expr("avg(value) AS value"))
    )
    return readings.selectExpr(
        "series_name",
        "sample_time",
        """stack(2, id_subsistema, value, true,
                    if(series_name = 'interchange', id_destino, NULL), -value, false)
           AS (subsystem, value, own)""",
    ).where("subsystem IS NOT NULL")


def compute_subsystem_balance(
    samples: DataFrame, generation: DataFrame, series: DataFrame
) -> DataFrame:
    """Compute generation, net exports, implied demand and curtailment per subsystem and hour."""

    def sum_by_hour(
        df: DataFrame, subsystem_col: str, value_col: Column | str, output_col: str
    ) -> DataFrame:
        grouped = df.where(F.isnotnull(subsystem_col)).groupBy(
            F.col(subsystem_col).alias("subsystem"),
            hour_start("sample_time").alias("hour_start"),
        )
        return grouped.agg(exact_sum(value_col).alias(output_col))

    generation_mwh = generation_mw() * GENERATION.sample_hours
    flows = _attribute_readings_to_subsystems(
        series.where("series_name = 'interchange'")
    )
    hourly_dfs = [
        sum_by_hour(
            timed(generation), "id_subsistema", generation_mwh, "generation_mwh"
        ),
        sum_by_hour(flows, "subsystem", "value", "net_export_mwh"),
        sum_by_hour(
            with_energy(timed(samples)),
            "id_subsistema",
            "curtailed_mwh",
            "curtailed_mwh",
        ),
    ]
    agg_exprs = [F.sum(df.columns[-1]).alias(df.columns[-1]) for df in hourly_dfs]
    balance = (
        union_by_name(hourly_dfs).groupBy("subsystem", "hour_start").agg(*agg_exprs)
    )
    return balance.selectExpr(
        "*", "generation_mwh - zeroifnull(net_export_mwh) AS demand_mwh"
    )


def aggregate_subsystem_daily(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Aggregate daily load, hydrology, marginal cost, net exports and curtailment per subsystem."""
    readings = _attribute_readings_to_subsystems(series).withColumn(
        "day", F.to_date("sample_time")
    )
    curtailment = (
        with_energy(timed(samples.where("id_subsistema IS NOT NULL")))
        .groupBy(
            F.expr("id_subsistema AS subsystem"), F.expr("to_date(sample_time) AS day")
        )
        .agg(F.expr("sum(curtailed_mwh) AS curtailed_mwh"), F.expr("true AS own"))
    )
    grouped = union_by_name([readings, curtailment]).groupBy("subsystem", "day")
    return (
        grouped.agg(
            *(
                F.expr(
                    f"avg(value) FILTER (WHERE series_name = '{series_name}') AS {output_col}"
                )
                for series_name, output_col in _DAILY_MEAN_COLUMNS.items()
            ),
            F.expr(
                "sum(value) FILTER (WHERE series_name = 'interchange') AS net_export_mwh"
            ),
            F.expr("sum(curtailed_mwh) AS curtailed_mwh"),
            F.expr("bool_or(own) AS reported"),
        )
        .where("reported")
        .drop("reported")
    )
