"""Global ranking and running totals for inputs too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillwatt.session import materialize


def assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows roughly evenly by ``order_by`` and add the partition ID as ``slice``.

    Range boundaries are sampled, so the result is materialized to keep slices stable across uses.
    """
    partitioned = df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *order_by
    )
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add each row's ``position``, and the ``running_total`` and ``grand_total`` of ``value_col``.

    ``order_by`` must have no ties. Each range partition is computed independently, then offset by
    the preceding partitions, so only one summary row per partition is shuffled to a single task.
    """
    partitioned = assign_range_slices(df, order_by)
    slice_summaries = partitioned.groupBy("slice").agg(
        F.expr("count(*) AS size"), F.sum(value_col).alias("amount")
    )
    preceding_window_sql = (
        "OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    offsets = slice_summaries.selectExpr(
        "slice",
        f"coalesce(sum(size) {preceding_window_sql}, 0) AS rows_before",
        f"coalesce(sum(amount) {preceding_window_sql}, 0) AS amount_before",
        "sum(amount) OVER () AS grand_total",
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, "slice").select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(running_window)).alias("position"),
        (F.col("amount_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        "grand_total",
    )
