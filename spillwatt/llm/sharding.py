"""Size-balanced sharding with Karmarkar-Karp differencing, keeping each group in one shard.

The largest differencing method (Karmarkar and Karp, 1982) is sequential, so it runs on blocks of
groups. Groups too heavy to balance within a block are assigned first, recursively. Each block then
starts from its proportional share of the resulting imbalance, so that the combined assignments
produce balanced shards.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillwatt.llm.arrays import to_numpy
from spillwatt.llm.tasks import bind_group_function, ship_package
from spillwatt.operators.joins import join_null_safe
from spillwatt.operators.ranking import assign_range_slices
from spillwatt.session import Materializer, interim_tables

# A group is heavy if it exceeds this fraction of a block's per-shard load.
_HEAVY_GROUP_FRACTION = 1 / 8


def partition_by_differencing(weights: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return a partition index for each weight, balancing partitions with initial ``loads``.

    Each weight starts as its own partial solution, and the initial loads form one more. The two
    with the largest spread are merged, pairing the heaviest partition of one with the lightest of
    the other, until one remains. Backtracking through the merges recovers the assignments.
    """
    count, num_parts = len(weights), len(loads)
    labels = np.argsort(-loads, kind="stable")
    sums = {count: loads[labels]}
    heap = [
        (-spread, n) for n, spread in enumerate([*weights.tolist(), int(np.ptp(loads))])
    ]
    heapq.heapify(heap)
    one_hot = np.eye(1, num_parts, dtype=np.int64)[0]
    merges = []
    while len(heap) > 1:
        pair = [heapq.heappop(heap)[1] for _ in range(2)]
        first, second = (
            one_hot * weights[n] if n < count else sums.pop(n) for n in pair
        )
        merged = first + second[::-1]
        order = np.argsort(-merged, kind="stable").astype(np.min_scalar_type(num_parts))
        merges.append((*pair, order))
        sums[count + len(merges)] = sorted_sums = merged[order]
        heapq.heappush(
            heap, (int(sorted_sums[-1] - sorted_sums[0]), count + len(merges))
        )

    mappings = {count + len(merges): np.arange(num_parts)}
    assignments = np.empty(count, np.int64)
    for node_id, (first, second, order) in reversed(list(enumerate(merges, count + 1))):
        mapping = np.empty(num_parts, np.int64)
        mapping[order] = mappings.pop(node_id)
        for n, child_mapping in ((first, mapping), (second, mapping[::-1])):
            if n < count:
                assignments[n] = child_mapping[0]
            else:
                mappings[n] = child_mapping
    return labels[np.argsort(mappings[count])][assignments]


def _assign_block_to_shards(
    excess: np.ndarray, total: int, groups: pa.Table
) -> pa.Table:
    groups = groups.sort_by([("weight", "descending"), ("key", "ascending")])
    weights = to_numpy(groups["weight"])
    initial_loads = np.rint(excess * (weights.sum() / max(total, 1))).astype(np.int64)
    shard_ids = pa.array(partition_by_differencing(weights, initial_loads), pa.int32())
    return groups.select(["key", "weight"]).append_column("shard", shard_ids)


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, groups_per_shard: int, store: Materializer
) -> DataFrame:
    """Assign a ``shard`` to each (``key``, ``weight``) row, starting with the heavy groups."""
    count, mean_weight, max_weight = groups.selectExpr(
        "count(*)", "avg(weight)", "max(weight)"
    ).first()
    threshold = (mean_weight or 0) * max(2, groups_per_shard * _HEAVY_GROUP_FRACTION)
    loads = np.zeros(num_shards, np.int64)
    heavy_df = None
    if count and max_weight > threshold:
        heavy_df = _assign_groups_to_shards(
            groups.where(F.col("weight") > threshold),
            num_shards,
            groups_per_shard,
            store,
        )
        for shard, load in heavy_df.groupBy("shard").sum("weight").collect():
            loads[shard] = load
    num_blocks = max(1, math.ceil(count / (groups_per_shard * num_shards)))
    light_total = round(count * (mean_weight or 0)) - int(loads.sum())
    light_df = store(
        groups.where(F.col("weight") <= threshold)
        .groupBy(F.pmod(F.xxhash64("key"), num_blocks).alias("block"))
        .applyInArrow(
            bind_group_function(
                _assign_block_to_shards, loads - loads.min(), light_total
            ),
            "key binary, weight bigint, shard int",
        )
    )
    return light_df if heavy_df is None else heavy_df.union(light_df)


def assign_shards(
    rows: DataFrame,
    size: Column,
    group: Column,
    num_shards: int,
    groups_per_shard: int = 256,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within each shard.

    Rows with the same ``group`` (string or binary) share a shard; nulls form one group. Total
    ``size`` per shard is as balanced as the groups allow. Each task assigns about
    ``groups_per_shard * num_shards`` groups. Slots are ordered by row hash, which shuffles each
    shard deterministically.

    A null or negative size counts as 0. Duplicate rows get separate slots. Existing ``shard`` and
    ``slot`` columns are overwritten, and all other columns are preserved.
    """
    if min(num_shards, groups_per_shard) < 1:
        raise ValueError("shards and groups_per_shard must be positive")
    ship_package(rows.sparkSession)
    keyed_df = rows.select(
        F.struct("*").alias("row"),
        F.unhex(F.sha2(group, 256)).alias("key"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("weight"),
    )
    with interim_tables(rows.sparkSession) as store:
        groups = store(keyed_df.groupBy("key").agg(F.sum("weight").alias("weight")))
        assignments = _assign_groups_to_shards(
            groups, num_shards, groups_per_shard, store
        ).drop("weight")
        sharded_df = join_null_safe(keyed_df, assignments, ["key"], "inner")
        return _with_slots(
            sharded_df.selectExpr("row", "shard", "xxhash64(to_json(row)) AS lot")
        )


def _with_slots(sharded_df: DataFrame) -> DataFrame:
    """Number each shard's rows by range slice, so that no task holds an entire shard."""
    sliced_df = assign_range_slices(sharded_df, ["shard", "lot"])
    sizes = sliced_df.groupBy("shard", "slice").agg(F.count("*").alias("size"))
    running_total = F.sum("size").over(Window.partitionBy("shard").orderBy("slice"))
    offsets = sizes.select(
        "shard", "slice", (running_total - F.col("size")).alias("start")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("lot")
    )
    row = F.col("row").withField("shard", F.col("shard"))
    numbered_df = sliced_df.join(offsets, ["shard", "slice"]).withColumn(
        "slot", F.col("start") + row_number - 1
    )
    return numbered_df.select(row.withField("slot", F.col("slot")).alias("row")).select(
        "row.*"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as a new Parquet table partitioned by shard.

    A large shard spans several files, each holding consecutive slots in order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
