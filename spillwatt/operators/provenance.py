"""Summaries of the provenance log and of load runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.numeric import round_half_up
from spillwatt.operators.joins import get_latest_per_key, union_by_name
from spillwatt.operators.ranking import assign_range_slices

_KEYS = ["source", "period"]


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per source and period, by append order rather than fetch time.

    A record with a null source or period fails the job.
    """
    error_message = F.format_string(
        "manifest line %d has no source or period", "line_no"
    )
    key_assertion = F.assert_true(
        F.expr("source IS NOT NULL AND period IS NOT NULL"), error_message
    )
    return get_latest_per_key(records, _KEYS, ["line_no"]).where(key_assertion.isNull())


def summarize_manifest(records: DataFrame) -> DataFrame:
    """Return the latest records with their size in megabytes, sorted by source and period."""
    megabytes = round_half_up(F.col("bytes") / 1e6, 1).alias("mb")
    latest = get_latest_records(records).select(
        *_KEYS, "sha256", "rows", megabytes, "fetched_at"
    )
    return latest.orderBy(*_KEYS)


def count_revisions(records: DataFrame) -> DataFrame:
    """Count loads, changes and reverts to an earlier hash per source and period.

    The log may be skewed towards one period, so changes are counted within range partitions first
    and then across partition boundaries.
    """
    valid_records = records.dropna(subset=[*_KEYS, "sha256"]).select(
        *_KEYS, "line_no", "sha256", "rows"
    )
    loads = assign_range_slices(valid_records, [*_KEYS, "line_no"])

    previous_hash_sql = (
        "lag(sha256) OVER (PARTITION BY source, period, slice ORDER BY line_no)"
    )
    slice_summaries = (
        loads.withColumn("changed", F.expr(f"sha256 <> {previous_hash_sql}"))
        .groupBy(*_KEYS, "slice")
        .agg(
            F.expr("count_if(changed) AS changes"),
            F.expr("min(struct(line_no, sha256, rows)) AS opening"),
            F.expr("max(struct(line_no, sha256, rows)) AS closing"),
        )
    )
    previous_hash_sql = (
        "lag(closing.sha256) OVER (PARTITION BY source, period ORDER BY slice)"
    )
    change_totals = (
        slice_summaries.withColumn(
            "changed", F.expr(f"opening.sha256 <> {previous_hash_sql}")
        )
        .groupBy(*_KEYS)
        .agg(
            F.expr("sum(changes) + count_if(changed) AS changes"),
            F.expr("max(closing).rows - min(opening).rows AS row_growth"),
        )
    )
    load_counts = loads.groupBy(*_KEYS).agg(
        F.expr("count(*) AS loads"), F.expr("count(DISTINCT sha256) AS versions")
    )
    # Each version after the first is introduced by exactly one change; other changes are reverts.
    return load_counts.join(change_totals, _KEYS).selectExpr(
        *_KEYS,
        "loads",
        "versions",
        "changes",
        "changes - versions + 1 AS reverts",
        "row_growth",
    )


def tally(*status_dfs: DataFrame) -> DataFrame:
    """Count each dataset's files by landing and staging ``status``, including zero counts."""
    files = union_by_name(df.select("dataset", "status") for df in status_dfs)
    statuses = ("ok", "skipped", "absent", "staged", "quarantined")
    return files.groupBy("dataset").agg(
        *(F.expr(f"count_if(status = '{status}') AS {status}") for status in statuses)
    )
