"""Streaming aggregates small enough for Spark's state store: plant-months and subsystem-hours.

Each batch emits the complete totals of the groups it changed, so upserts are idempotent on replay.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.labels import fill_unknown
from spillwatt.functions.numeric import exact_sum
from spillwatt.functions.periods import month_label
from spillwatt.operators import mart
from spillwatt.operators.samples import (
    filter_identified,
    aggregate_by_month,
    timed,
    with_energy,
)
from spillwatt.session import interim_tables
from spillwatt.streaming.live_table import LiveTable
from spillwatt.streaming.sinks import StreamPipeline
from spillwatt.warehouse.layout import Warehouse


def _build_upsert_pipeline(
    totals: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    keys: Sequence[str],
    output_columns: Sequence[str],
) -> StreamPipeline:
    live_table = LiveTable(
        warehouse.table(table_name, partition_by="month"), totals.schema
    )

    def upsert(updates: DataFrame, _: int) -> None:
        with interim_tables(warehouse.spark) as materialize:
            live_table.add(materialize(updates), keys)

    checkpoint = warehouse.checkpoint(table_name)
    return StreamPipeline(
        totals,
        upsert,
        checkpoint,
        lambda: live_table.table.read().select(*output_columns),
    )


def plant_months(samples: DataFrame, warehouse: Warehouse) -> StreamPipeline:
    """Build a pipeline that maintains sample count, energy and curtailment rate per plant-month."""
    totals = aggregate_by_month(
        with_energy(timed(filter_identified(samples))),
        ["id_ons", "source"],
        F.expr("count(*) AS samples"),
        *mart.energy_agg_exprs(),
    )
    monthly = mart.finalize_measures(totals)
    return _build_upsert_pipeline(
        monthly, warehouse, "live_plant_monthly", mart.KEYS, monthly.columns
    )


def subsystem_windows(
    samples: DataFrame, warehouse: Warehouse, hours: int = 3
) -> StreamPipeline:
    """Build a pipeline that sums subsystem curtailment over ``hours``-long windows sliding hourly."""
    window = F.window("sample_time", f"{hours} hours", "1 hour")
    totals = (
        with_energy(timed(samples))
        .groupBy(fill_unknown("id_subsistema").alias("subsystem"), window)
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("count_if(cod_razaorestricao <> '') AS restricted_samples"),
            exact_sum("curtailed_mwh").alias("curtailed_mwh"),
        )
    )
    window_totals = totals.selectExpr(
        "subsystem", "window.start AS window_start", "* EXCEPT (subsystem, window)"
    )
    return _build_upsert_pipeline(
        window_totals.withColumn("month", month_label("window_start")),
        warehouse,
        "live_subsystem_windows",
        ["subsystem", "window_start"],
        window_totals.columns,
    )
