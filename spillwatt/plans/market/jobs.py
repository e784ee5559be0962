"""Jobs that compute price, revenue and plant performance metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spillwatt.functions.periods import month_start
from spillwatt.operators import market, mart, performance
from spillwatt.operators.samples import strictly_timed
from spillwatt.plans.registers.jobs import (
    read_plants,
    read_stakes,
    resolve_registry_matches,
)
from spillwatt.plans.samples.jobs import read_samples
from spillwatt.session import run_concurrently
from spillwatt.sources.tables import Tables
from spillwatt.warehouse.layout import Warehouse


def read_valued_plant_months(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return energy, rate and revenue per plant-month, plus registry matches, from one scan."""
    totals = market.aggregate_revenue_totals(
        strictly_timed(read_samples(spark, data_dir)),
        Tables(spark, data_dir)["subsystem_series"],
        month_start("sample_time"),
    )
    return market.aggregate_plant_monthly_revenue(totals), resolve_registry_matches(
        totals, data_dir
    )


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's share of monthly generation by region."""
    return performance.compute_generation_mix(
        Tables(spark, data_dir)["generation_hourly"]
    )


def subsystem_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily curtailment, load, hydrology, marginal cost and net exports per region."""
    series = Tables(spark, data_dir)["subsystem_series"]
    return market.aggregate_subsystem_daily(read_samples(spark, data_dir), series)


def subsystem_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly generation, net exports, implied demand and curtailment per region."""
    tables = Tables(spark, data_dir)
    return market.compute_subsystem_balance(
        read_samples(spark, data_dir),
        tables["generation_hourly"],
        tables["subsystem_series"],
    )


def curtailment_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate curtailment by restriction reason and electricity price band."""
    series = Tables(spark, data_dir)["subsystem_series"]
    return market.aggregate_by_price_band(read_samples(spark, data_dir), series)


def plant_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each plant's generation and curtailment at its region's half-hourly marginal cost."""
    series = Tables(spark, data_dir)["subsystem_series"]
    return market.compute_plant_revenue(read_samples(spark, data_dir), series)


def settlement_revenue_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every plant's revenue at the last known settlement price, and its capture price."""
    tables = Tables(spark, data_dir)
    return market.compute_settlement_revenue(
        tables["generation_hourly"], tables["subsystem_series"]
    )


def capacity_factor_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered plant's monthly capacity factor and flag impossible values."""
    generation = Tables(spark, data_dir)["generation_hourly"]
    return performance.compute_capacity_factors(
        generation, read_plants(spark, data_dir)
    )


def availability_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the available and connected shares of each plant's installed capacity by month."""
    return performance.compute_availability(
        Tables(spark, data_dir)["availability_hourly"]
    )


def company_fleet_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capacity, output, capacity factor and availability by owner, technology and month."""
    tables = Tables(spark, data_dir)
    return performance.compute_fleet_performance(
        tables["generation_hourly"],
        tables["availability_hourly"],
        read_plants(spark, data_dir),
        read_stakes(spark, data_dir),
    )


def plant_monthly_extended(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the mart enriched with capacity factor, availability and revenue columns."""
    tables = Tables(spark, data_dir)
    scans = [
        partial(read_valued_plant_months, spark, data_dir),
        partial(performance.metered_days, tables["generation_hourly"]),
    ]
    (monthly_revenue, matches), daily_generation = run_concurrently(spark, scans)
    extended_mart = performance.build_extended_mart(
        monthly_revenue,
        matches,
        read_plants(spark, data_dir),
        daily_generation,
        tables["availability_hourly"],
    ).select(*mart.KEYS, "registry_ceg", *mart.MEASURES, *performance.EXTENDED_MEASURES)
    return (
        Warehouse(spark, warehouse)
        .table("mart_plant_monthly_extended")
        .overwrite(extended_mart)
    )
