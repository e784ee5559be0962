"""Partition shingle sets into independent neighbourhoods with no links between them.

Unrelated texts are all at distance 1 from one another, and therefore from any pivot, so the
triangle inequality cannot prune them. Two lossless filters separate them beforehand: private
shingle counting and prefix filtering.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillwatt.llm.arrays import Ragged, find_run_starts
from spillwatt.llm.jaccard.sets import marks, shingle_sets
from spillwatt.llm.tasks import map_texts, bind_group_function
from spillwatt.operators import graph
from spillwatt.operators.joins import join_lookup
from spillwatt.session import Materializer

_BUCKET_SHINGLES = 2_000_000
_SHARED_OWNER = -1
# With up to this many sets, at least 97% have a collision-free 31-bit mark (set hash).
_SHORT_MARK_SETS = 1 << 26


def meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check ``numerator / denominator >= threshold`` using exact arithmetic."""
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _pack_by_bucket(
    buckets: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack values into one row of list columns per bucket to avoid per-row overhead."""
    buckets = buckets.astype(np.min_scalar_type(num_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = find_run_starts(buckets[order])
    offsets = np.append(starts, len(order))
    list_columns = {
        name: Ragged(values[order], offsets).to_arrow()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32)} | list_columns
    )


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of values that occur more than once, grouped by value."""
    order = np.argsort(values)
    equals_next = np.diff(values[order]) == 0
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[1:] = equals_next
    is_duplicate[:-1] |= equals_next
    return order[is_duplicate]


def _find_shingle_owners(
    shingles: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct shingles and the mark of each one's sole owner, or ``_SHARED_OWNER``.

    The third array is a mask of the input shingles that have more than one distinct owner.
    """
    duplicate_indices = _find_duplicate_indices(shingles)
    starts = find_run_starts(shingles[duplicate_indices])
    min_owner, max_owner = (
        ufunc.reduceat(holders[duplicate_indices], starts)
        for ufunc in (np.minimum, np.maximum)
    )
    is_shared = np.zeros(len(shingles), bool)
    is_shared[duplicate_indices] = np.repeat(
        min_owner != max_owner, np.diff(starts, append=len(duplicate_indices))
    )
    # Preserve input order so that each set's marks stay contiguous and compress well.
    is_unique = np.ones(len(shingles), bool)
    is_unique[duplicate_indices] = False
    return (
        np.append(shingles[is_unique], shingles[duplicate_indices[starts]]),
        np.append(
            holders[is_unique],
            np.where(min_owner == max_owner, min_owner, _SHARED_OWNER),
        ),
        is_shared,
    )


def _count_shingles_by_owner(
    shingles: np.ndarray, holders: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each owner's ``mark`` and its distinct count of the given ``shared`` shingles."""
    order = np.lexsort((shingles, holders))
    shingles = shingles[order]
    holders = holders[order]
    is_first = np.zeros(len(order), bool)
    is_first[find_run_starts(shingles)] = is_first[find_run_starts(holders)] = True
    owners, counts = np.unique(
        holders[is_first & (holders != _SHARED_OWNER)], return_counts=True
    )
    return {"mark": owners, "shared": counts.astype(np.int32)}


def _high_32_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int32)


def _partition_shingles(
    width: int, buckets: int, mark_type: type, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield shingles packed by bucket, plus one row counting those shared within this batch."""
    sets = shingle_sets(docs["text"], width)
    owners = np.repeat(
        (marks(sets) & np.iinfo(mark_type).max).astype(mark_type), sets.lengths
    )
    shingles, holders, is_shared = _find_shingle_owners(sets.values, owners)
    # 32 hash bits are enough within a bucket: a collision can only keep a set from being pruned.
    # Two colliding shingles of one set would count once there, so flag the second as shared here.
    is_shared[1:] |= np.diff(_high_32_bits(sets.values)) == 0
    bucket_ids = shingles.astype(np.uint32) % buckets
    shingle_batch = _pack_by_bucket(
        bucket_ids, buckets, shingles=_high_32_bits(shingles), holders=holders
    )
    # Any bucket can forward these counts with its own; choosing by the sum of marks avoids skew.
    counts = _count_shingles_by_owner(sets.values[is_shared], owners[is_shared])
    count_batch = _pack_by_bucket(
        np.full_like(counts["mark"], counts["mark"].sum() % buckets), buckets, **counts
    )
    combined = pa.concat_tables(
        [pa.table(shingle_batch), pa.table(count_batch)], promote_options="default"
    )
    yield from combined.to_batches()


def _count_shared_shingles(buckets: int, sent: pa.Table) -> pa.Table:
    shingles, holders = (
        Ragged.of(sent[name]).values for name in ("shingles", "holders")
    )
    is_shared = _find_shingle_owners(shingles, holders)[2]
    local_counts = _count_shingles_by_owner(shingles[is_shared], holders[is_shared])
    counts = {
        name: np.append(local_counts[name], Ragged.of(sent[name]).values)
        for name in local_counts
    }
    return pa.table(_pack_by_bucket(counts["mark"] % buckets, buckets, **counts))


def _sum_shared_counts(counts: pa.Table) -> pa.Table:
    flattened = pa.table(
        {name: Ragged.of(counts[name]).values for name in ("mark", "shared")}
    )
    totals = flattened.group_by("mark", use_threads=False).aggregate(
        [("shared", "sum")]
    )
    return totals.rename_columns({"shared_sum": "shared"})


def add_private_shingle_counts(
    texts: DataFrame, distinct_sets: DataFrame, width: int
) -> DataFrame:
    """Add ``private``, a lower bound on the number of shingles unique to each distinct set.

    ``distinct_sets`` has each set's ``mark``, ``size`` and number of ``copies``. Even a shingle
    found in a third of the corpus causes little skew, because it is emitted only once per batch of
    a few megabytes of text.

    As the corpus grows, each set spans more buckets and its mark is shuffled to all of them. To
    limit shuffle size, marks are only as wide as the number of sets requires, and buckets report
    only shared shingles.
    """
    num_sets, num_shingles = distinct_sets.selectExpr(
        "count(*)", "ifnull(sum(size * copies), 0)"
    ).first()
    num_buckets = max(1, math.ceil(num_shingles / _BUCKET_SHINGLES))
    mark_type, sql_type = (
        (np.int32, "int") if num_sets <= _SHORT_MARK_SETS else (np.int64, "bigint")
    )
    counts_schema = f"mark array<{sql_type}>, shared array<int>"
    schema = (
        f"bucket int, shingles array<int>, holders array<{sql_type}>, {counts_schema}"
    )
    counts = (
        map_texts(
            texts.select("text"),
            partial(_partition_shingles, width, num_buckets, mark_type),
            schema,
        )
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            bind_group_function(_count_shared_shingles, num_buckets),
            f"bucket int, {counts_schema}",
        )
        .groupBy("bucket")
        .applyInArrow(_sum_shared_counts, f"mark {sql_type}, shared bigint")
    )
    truncated_mark = F.col("mark").bitwiseAND(np.iinfo(mark_type).max).cast(sql_type)
    # Sets with colliding marks get a combined count, which is unreliable, so fall back to 0.
    private_count = F.expr(
        "if(count(*) OVER (PARTITION BY mark) = 1, size - ifnull(shared, 0), 0)"
    )
    sets_with_counts = distinct_sets.withColumn("mark", truncated_mark).join(
        counts, "mark", "left"
    )
    return sets_with_counts.withColumn("private", private_count).drop("mark", "shared")


def assign_regions(
    sets: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Assign each ``set_id`` that may have a link to a ``region`` containing all its matches.

    Uses prefix filtering (Chaudhuri et al., ICDE 2006). With shingles ordered from rare to
    frequent, the first one that two linked sets share precedes the rest of their intersection in
    both, so it lies in the prefix that leaves room for the required overlap. Regions are the
    connected components of sets with overlapping prefixes. Shingles with the same frequency and
    minimum ``set_id`` are grouped, which collapses a shared passage into one row.
    """
    set_shingles = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_stats = set_shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("set_id").alias("first")
    )
    passages = (
        join_lookup(set_shingles, shingle_stats.where("n > 1"), ["shingle"])
        .groupBy("set_id", "n", "first")
        .count()
        .join(sets.select("set_id", "size"), "set_id")
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(F.desc("n"), "first")
    )
    prefixes = passages.withColumn(
        "leads", meets_threshold(suffix_size, F.col("size"), threshold)
    )
    prefixes = store(prefixes.where("leads").select("set_id", "n", "first"))
    components = graph.find_connected_components(
        graph.build_star_edges(prefixes, "set_id", "n", "first")
    )
    return components.selectExpr("node AS set_id", "string(component) AS region")
