"""Typed fact tables from the staged text of the hourly datasets and the regional series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.parsing import number
from spillwatt.operators.market import clean_series
from spillwatt.operators.samples import filter_identified, timed

# Fact table name for each series: marginal cost, settlement price, load, reservoir level, inflow
# and interchange between subsystems.
SERIES_TABLES = {
    "cmo": "fact_cmo_hh",
    "pld": "fact_pld",
    "load": "fact_load_d",
    "ear": "fact_ear_d",
    "ena": "fact_ena_d",
    "interchange": "fact_interchange_h",
}


def build_series_facts(series: DataFrame) -> dict[str, DataFrame]:
    """Build one fact table per series, keyed by table name.

    Each holds the mean ``reading`` and the row count (``deliveries``) per subsystem and timestamp.
    Rows without a subsystem, timestamp or numeric value are dropped. Outliers are kept, and gaps
    are not filled.
    """
    readings = (
        clean_series(series)
        .groupBy(
            "series_name",
            F.expr("id_subsistema AS subsystem"),
            F.expr("if(series_name = 'interchange', id_destino, NULL) AS to_subsystem"),
            F.expr("sample_time AS reading_time"),
        )
        .agg(F.expr("avg(value) AS reading"), F.expr("count(*) AS deliveries"))
    )
    return {
        table_name: readings.where(F.col("series_name") == series_name).drop(
            "series_name"
        )
        for series_name, table_name in SERIES_TABLES.items()
    }


def build_hourly_facts(staged: DataFrame) -> DataFrame:
    """Parse timestamps and measures of rows with a plant id and a time, keeping duplicates."""
    measures = {
        name: number(name) for name in staged.columns if name.startswith("val_")
    }
    return timed(filter_identified(staged)).withColumns(measures).drop("din_instante")
