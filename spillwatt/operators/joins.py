"""Join, union and aggregation helpers that handle skewed keys."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20
# Broadcasts stay in memory until they are garbage collected, so they accumulate in long jobs.
STEP_BROADCAST_BYTES = 2 << 20

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily restrict automatic broadcast joins to inputs that AQE measures as small.

    Spark would otherwise estimate a materialized table's size from its files, although the rows can
    take 70 times as much memory. The threshold is ``STEP_BROADCAST_BYTES`` unless the session has a
    lower one. The settings apply session-wide until the context exits and do not affect results.
    """
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (_BROADCAST_THRESHOLD_KEY, _AQE_BROADCAST_THRESHOLD_KEY)
    }
    threshold = original_conf[_AQE_BROADCAST_THRESHOLD_KEY] or spark.conf.get(
        _BROADCAST_THRESHOLD_KEY
    )
    if not threshold.startswith("-"):
        threshold_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                threshold
            )
        )
        threshold = min(threshold_bytes, STEP_BROADCAST_BYTES)
    spark.conf.set(_AQE_BROADCAST_THRESHOLD_KEY, threshold)
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, -1)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fits_broadcast(
    df: DataFrame, row_bytes: Column | int = 64, step: bool = False
) -> bool:
    """Return whether a materialized DataFrame fits in ``BROADCAST_BYTES`` at ``row_bytes`` per row.

    Set ``step`` for one step of a long job, where it must also fit in ``STEP_BROADCAST_BYTES``.
    """
    threshold = min(BROADCAST_BYTES, STEP_BROADCAST_BYTES) if step else BROADCAST_BYTES
    return (df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= threshold


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it passes :func:`fits_broadcast`."""
    return F.broadcast(df) if fits_broadcast(df, row_bytes) else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that is aggregated by ``keys`` and has no null keys.

    The result matches a plain join but avoids two performance problems. Spark would reuse the
    aggregate's partitioning, which prevents it from splitting a hot key across tasks. It would also
    push ``IS NOT NULL`` down to the scan, parsing each row's text-derived keys a second time.
    """
    return join_null_safe(df, lookup, keys, how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The grouping keys must not be null.

    A window would send an entire group to one task. This aggregates partially before the shuffle,
    then joins the result back in a way that Spark can broadcast or split on skew.
    """
    return join_lookup(df, df.groupBy(*keys).agg(*agg_exprs), keys)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the latest full row per key by ``order_by``, with optional group-level aggregates.

    Using an aggregate means only one row per key and input partition is shuffled.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.expr(f"max(struct({', '.join([*order_by, *value_cols])})) AS _last")
    grouped = df.groupBy(*keys).agg(latest_row, *agg_exprs)
    return grouped.selectExpr(
        *("_last.*" if name == "_last" else name for name in grouped.columns)
    )
