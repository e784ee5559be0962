"""Streaming pipelines that keep per-sample state indefinitely.

The state is as large as the data, too large for a state store, so it is kept in warehouse tables
partitioned by day. Each batch appends to them and reads only the partitions it affects. Partial
sums are appended with their batch ID so that replayed batches can be detected.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillwatt.errors import SpillwattError
from spillwatt.functions.numeric import exact_sum, round_half_up
from spillwatt.functions.parsing import number
from spillwatt.functions.periods import hour_start
from spillwatt.operators.audits import READING_COLUMNS
from spillwatt.operators.joins import union_by_name
from spillwatt.operators.samples import (
    PLANT_KEYS,
    filter_identified,
    filter_restricted,
    timed,
    with_energy,
)
from spillwatt.session import Materializer, interim_tables
from spillwatt.sources.datasets import GENERATION
from spillwatt.streaming.live_table import LiveTable
from spillwatt.streaming.sinks import StreamPipeline
from spillwatt.warehouse.layout import Warehouse

# Readings per task: the minimum that justifies a task and the maximum it should have to sort.
TASK_READINGS = (100_000, 1_000_000)


def _partition_by_day(readings: DataFrame, materialize: Materializer) -> DataFrame:
    """Repartition readings evenly, assigning each ``task`` ID a contiguous date range.

    Days are split across tasks by plant. This co-locates duplicates and keeps each plant's readings
    together, so they compress well regardless of the number of plants and tasks.
    """
    daily_counts = materialize(readings.groupBy("day").count())
    total_rows = daily_counts.agg(F.sum("count")).first()[0] or 1
    min_rows, max_rows = TASK_READINGS
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(total_rows / max_rows), min(parallelism, total_rows // min_rows)
    )
    day_offsets = daily_counts.selectExpr(
        "*", "sum(count) OVER (ORDER BY day) - count AS earlier"
    )
    position_expr = "earlier + pmod(xxhash64(id_ons, nom_usina), count)"
    return (
        readings.join(F.broadcast(day_offsets), "day")
        .selectExpr(
            *readings.columns,
            f"int(({position_expr}) * {num_tasks} div {total_rows}) AS task",
        )
        .repartitionById(num_tasks, "task")
    )


def _deduplicate_batch(
    batch: DataFrame, existing: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the batch's distinct readings not in ``existing``, clustered by day in one shuffle."""
    combined = union_by_name(
        [
            batch.withColumn("seen", F.lit(False)),
            existing.withColumn("seen", F.lit(True)),
        ]
    )
    # Put day first so that deduplication and the partitioned write share one sort.
    dedup_window = Window.partitionBy(
        "day", *batch.drop("day").columns, "task"
    ).orderBy(F.desc("seen"))
    ranked = _partition_by_day(combined, materialize).withColumn(
        "copy", F.row_number().over(dedup_window)
    )
    return ranked.where("copy = 1 AND NOT seen").select(*batch.columns)


def distinct_readings(samples: DataFrame, warehouse: Warehouse) -> StreamPipeline:
    """Build a pipeline that appends each distinct reading once, even if redelivered or late."""
    columns = [*PLANT_KEYS, "nom_usina", "sample_time", *READING_COLUMNS]
    readings = timed(filter_identified(samples)).select(
        *columns, F.to_date("sample_time").alias("day")
    )
    live_table = LiveTable(
        warehouse.table("live_distinct_samples", partition_by="day"), readings.schema
    )

    def append_new(batch: DataFrame, _: int) -> None:
        with interim_tables(warehouse.spark) as materialize:
            live_table.append(
                _deduplicate_batch(
                    batch, live_table.touched_by(batch).rows, materialize
                )
            )

    checkpoint = warehouse.checkpoint("live_distinct_samples")
    return StreamPipeline(
        readings,
        append_new,
        checkpoint,
        lambda: live_table.table.read().select(*columns),
    )


def _sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    measures = [(name, dtype) for name, dtype in df.dtypes if name not in keys]
    agg_exprs = [
        (exact_sum if dtype == "double" else F.sum)(name).alias(name)
        for name, dtype in measures
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def _build_incremental_aggregate_sink(
    df: DataFrame,
    warehouse: Warehouse,
    state_table_name: str,
    keys: Sequence[str],
    result_table_name: str,
    result_keys: Sequence[str],
    compute_results: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Build a sink that appends each batch's sums by ``keys`` to a state table and upserts results.

    ``compute_results`` returns at most one row per ``result_keys`` group from its complete sums.
    New rows may update a result but never delete it. For days not yet in the state table, the
    batch's own sums are complete, so only existing days are read back and re-aggregated.
    """
    state = LiveTable(warehouse.table(state_table_name, partition_by="day"), df.schema)
    result_schema = compute_results(state.table.current().only(()).rows).schema
    results = LiveTable(
        warehouse.table(result_table_name, partition_by="day"), result_schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = state.table.notes().get("batch", -1)
        if batch_id < last_batch_id:
            raise SpillwattError(
                f"{state.table.path} is ahead of its stream's checkpoint"
            )
        with interim_tables(warehouse.spark) as materialize:
            batch_sums = materialize(_sum_by_keys(batch, keys))
            existing_days = state.touched_by(batch_sums).partitions
            if batch_id > last_batch_id:
                state.add(batch_sums, notes={"batch": batch_id}, meeting=existing_days)
            is_existing_day = F.col("day").isin(
                [F.lit(day).cast("date") for day in sorted(existing_days)]
            )
            new_day_sums = (
                batch_sums.where(~is_existing_day)
                if batch_id > last_batch_id
                else batch_sums.limit(0)
            )
            updates = compute_results(new_day_sums.dropna(subset=list(result_keys)))
            if existing_days:
                changed_keys = (
                    batch_sums.where(is_existing_day).select(*result_keys).distinct()
                )
                partial_sums = state.table.current().only(existing_days).rows
                totals = _sum_by_keys(
                    partial_sums.join(changed_keys, list(result_keys), "left_semi"),
                    keys,
                )
                updates = materialize(updates.unionByName(compute_results(totals)))
            results.add(updates, result_keys, meeting=existing_days)

    return process_batch


def daily_alerts(losses: DataFrame, limit_mwh: float) -> DataFrame:
    """Return plant-days whose cumulative loss reaches the limit.

    Expects one ``mwh`` value per plant and sample time.
    """
    day_keys = [*PLANT_KEYS, "day"]
    running_window = Window.partitionBy(*day_keys).orderBy("sample_time")
    running_totals = losses.withColumn(
        "so_far", round_half_up(exact_sum("mwh", running_window), 4)
    )
    # Losses are never negative, so the running total never decreases.
    return (
        running_totals.where(F.col("so_far") >= limit_mwh)
        .groupBy(*day_keys)
        .agg(
            F.expr("min(sample_time) AS alert_at"),
            F.expr("min(so_far) AS mwh_at_alert"),
            F.expr("max(so_far) AS day_mwh"),
        )
    )


def restriction_alerts(
    samples: DataFrame, warehouse: Warehouse, limit_mwh: float = 100
) -> StreamPipeline:
    """Build a pipeline that keeps one alert per plant-day whose curtailed energy reaches the limit.

    Alerts use event time, so a late row can trigger an alert or move one to an earlier time.
    """
    losses = with_energy(
        timed(filter_identified(filter_restricted(samples)))
    ).selectExpr(
        *PLANT_KEYS,
        "sample_time",
        "to_date(sample_time) AS day",
        "curtailed_mwh AS mwh",
    )
    table_name = "live_restriction_alerts"
    day_keys = [*PLANT_KEYS, "day"]
    compute_alerts = partial(daily_alerts, limit_mwh=limit_mwh)
    sink = _build_incremental_aggregate_sink(
        losses,
        warehouse,
        "live_sample_losses",
        [*day_keys, "sample_time"],
        table_name,
        day_keys,
        compute_alerts,
    )
    return StreamPipeline(
        losses, sink, warehouse.checkpoint(table_name), warehouse.table(table_name).read
    )


def matched_hours(hours: DataFrame) -> DataFrame:
    """Return plant-hours that have both observed and metered generation, with the difference."""
    measures = {name: F.col(name) for name in ("observed_mwh", "generation_mwh")}
    matched = hours.dropna(subset=list(measures))
    measures["gap_mwh"] = F.expr("generation_mwh - observed_mwh")
    return matched.withColumns(
        {name: round_half_up(measure, 4) for name, measure in measures.items()}
    )


def build_generation_match_pipeline(
    samples: DataFrame, generation: DataFrame, warehouse: Warehouse
) -> StreamPipeline:
    """Build a pipeline that matches half-hourly and metered output per plant and hour.

    Either side may arrive first. The two are unioned and aggregated instead of joined, so duplicate
    rows cannot cause join fan-out. Hours with both values are published to a separate table.
    """
    metered = generation.withColumns(
        {"metered": F.lit(True), "sample_hours": F.lit(GENERATION.sample_hours)}
    )
    readings = (
        timed(
            filter_identified(
                union_by_name([samples.withColumn("metered", F.lit(False)), metered])
            )
        )
        .withColumn("mwh", number("val_geracao") * F.col("sample_hours"))
        .where("mwh IS NOT NULL")
        .withColumn("hour_start", hour_start("sample_time"))
        .selectExpr(
            "id_ons",
            "hour_start",
            "to_date(sample_time) AS day",
            "if(metered, 0L, 1L) AS samples",
            "if(metered, NULL, mwh) AS observed_mwh",
            "if(metered, mwh, NULL) AS generation_mwh",
        )
    )
    table_name = "live_generation_match"
    keys = ["id_ons", "hour_start", "day"]
    sink = _build_incremental_aggregate_sink(
        readings, warehouse, "live_plant_hours", keys, table_name, keys, matched_hours
    )
    checkpoint = warehouse.checkpoint("live_plant_hours")
    return StreamPipeline(
        readings,
        sink,
        checkpoint,
        lambda: warehouse.table(table_name).read().drop("day"),
    )
