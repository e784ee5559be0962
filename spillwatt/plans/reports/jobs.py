"""Dashboard and analyst reporting jobs over the staged input tables."""

from pyspark.sql import DataFrame, SparkSession

from spillwatt.operators import report
from spillwatt.operators.mart import build_plant_monthly
from spillwatt.operators.samples import with_energy
from spillwatt.plans.mart.jobs import plant_monthly, build_warehouse_with_mart
from spillwatt.plans.samples.jobs import read_samples
from spillwatt.sources.tables import Tables
from spillwatt.warehouse import marts, views


def top_plants(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the latest month's 20 most curtailed plants using a saved query on the mart."""
    views.register_tables(build_warehouse_with_mart(Tables(spark, data_dir), warehouse))
    return spark.sql(views.load_saved_analyses()["most_curtailed_plants"])


def report_json(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the mart and the dashboard's JSON report, and return the report as a single row."""
    store = build_warehouse_with_mart(Tables(spark, data_dir), warehouse)
    return marts.write_report(store, with_energy(read_samples(spark, data_dir)))


def latest_month(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the mart and return the rows for its latest month."""
    return report.filter_latest_month(plant_monthly(spark, data_dir, warehouse))


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curtailed wind, solar and total GWh, the overall rate and the months covered."""
    return report.kpi_totals(build_plant_monthly(read_samples(spark, data_dir)))


def overall_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curtailed energy as a percentage of total potential generation."""
    return kpi_totals(spark, data_dir).select("rate_pct")


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first month, last month and number of months with data."""
    return kpi_totals(spark, data_dir).select("first_month", "last_month", "months")


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curtailed wind and solar GWh by month."""
    return report.monthly_trend(build_plant_monthly(read_samples(spark, data_dir)))


def subsystem_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank grid subsystems by curtailed energy, split into wind and solar."""
    return report.subsystem_breakdown(
        build_plant_monthly(read_samples(spark, data_dir), "subsystem_name")
    )


def reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restriction reasons by curtailed energy, split into wind and solar."""
    return report.reason_breakdown(with_energy(read_samples(spark, data_dir)))


def reason_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label and total curtailed GWh for each restriction reason."""
    return reason_breakdown(spark, data_dir).select("code", "label", "total")


def top_states(
    spark: SparkSession, data_dir: str, count: int = report.TOP_STATES
) -> DataFrame:
    """Return the states with the most curtailed energy across all months."""
    return report.top_states(
        build_plant_monthly(read_samples(spark, data_dir), "uf", "uf_name"), count
    )


def report_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert plant-month metrics to display units (GWh and percent)."""
    return report.convert_to_display_units(
        build_plant_monthly(read_samples(spark, data_dir))
    )


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restricted samples by subsystem, state and reason display label."""
    return report.count_restrictions_by_label(read_samples(spark, data_dir))
