"""Recursive Voronoi partitioning under the Jaccard distance, which is a metric.

A region contains residents (sets assigned to it) and replicas (sets copied from other regions), and
is responsible for the pairs with at least one resident. Pivots split it into cells, with each
resident assigned to its nearest pivot. By the triangle inequality, a set within ``radius`` of a
cell's resident is at most ``2 * radius`` farther from that cell's pivot than from its own, and at
most ``radius`` farther than the cell's farthest resident. Sets in this window are replicated into
the cell. Residents are replicated only to cells larger than their own, so each pair is handled in
exactly one cell (Jacox and Samet, "Metric space similarity joins", TODS 2008; Das Sarma et al.,
"ClusterJoin", VLDB 2014).

Members are rows of ``region``, ``set_id``, ``resident`` and the ``distance`` to the region's pivot.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillwatt.llm.arrays import Ragged, to_numpy
from spillwatt.llm.jaccard.sets import compute_overlap_sizes
from spillwatt.llm.screening import join_stored
from spillwatt.llm.tasks import bind_group_function
from spillwatt.session import Materializer

# Keeps floating-point error from excluding a candidate or wrongly proving a link.
DISTANCE_TOLERANCE = 1e-9
_MAX_PIVOTS = 16
# A cell is split again only if it has at most this fraction of its parent's members.
_MAX_SPLIT_RATIO = 0.9


def _assign_to_pivots(radius: float, rows: pa.Table) -> pa.Table:
    """Return each member's pivot distance for its home cell and each replication window it is in.

    Sets farther than ``2 * radius`` from all pivots would fall in every window. They are assigned
    to an outlier cell, number 0, where ``distance`` is measured to the first pivot.
    """
    pivots = rows.filter(rows["pivot"].is_valid()).sort_by("pivot")
    members = rows.filter(rows["pivot"].is_null())
    intersection, union = compute_overlap_sizes(
        Ragged.of(members["shingles"]), Ragged.of(pivots["shingles"])
    )
    distances = 1 - intersection / union
    min_distances = distances.min(axis=1, keepdims=True)
    home_cells = np.where(
        min_distances[:, 0] > 2 * radius, 0, distances.argmin(axis=1) + 1
    )
    in_window = np.hstack(
        [
            min_distances > radius - DISTANCE_TOLERANCE,
            distances <= min_distances + 2 * radius + DISTANCE_TOLERANCE,
        ]
    )
    member_indices, cells = np.nonzero(in_window)
    return (
        members.select(["region", "set_id"])
        .take(member_indices)
        .append_column("cell", pa.array(cells))
        .append_column(
            "home",
            pa.array(
                home_cells[member_indices],
                mask=~to_numpy(members["resident"])[member_indices],
            ),
        )
        .append_column(
            "distance", pa.array(distances[member_indices, np.maximum(cells - 1, 0)])
        )
    )


def _placements(
    members: DataFrame,
    regions: DataFrame,
    sets: DataFrame,
    radius: float,
    store: Materializer,
) -> DataFrame:
    """Sample pivots and compute each member's distances to them in task-sized slices."""
    sampling_window = Window.partitionBy("region").orderBy(
        F.xxhash64("set_id", "region"), "set_id"
    )
    pivots = (
        members.where("resident")
        .withColumn("pivot", F.row_number().over(sampling_window))
        .where(F.col("pivot") <= _MAX_PIVOTS)
        .join(regions, "region")
        .where("pivot * pivot <= population")
        .selectExpr(
            "region", "set_id", "resident", "pivot", "explode(sequence(0, slices - 1))"
        )
    )
    sliced_members = members.join(regions, "region").selectExpr(
        "region",
        "set_id",
        "resident",
        "NULL AS pivot",
        "pmod(xxhash64(set_id), slices) AS slice",
    )
    slice_assignments = store(sliced_members.union(pivots))
    return store(
        join_stored(
            sets.select("set_id", "shingles"),
            slice_assignments,
            ["set_id"],
            "inner",
            128,
            step=True,
        )
        .groupBy("region", "slice")
        .applyInArrow(
            bind_group_function(_assign_to_pivots, radius),
            "region string, set_id bigint, cell bigint, home bigint, distance double",
        )
    )


def _get_cell_members(
    placements: DataFrame, radius: float, store: Materializer
) -> DataFrame:
    """Return the members of each cell, labelled as a child region of its ``parent``."""
    cell_stats = store(
        placements.where("cell = home")
        .groupBy("region", "cell")
        .agg(
            F.expr("struct(count(*) AS n, cell) AS rank"),
            F.max("distance").alias("reach"),
        )
    )
    home_ranks = cell_stats.selectExpr("region", "cell AS home", "rank AS home_rank")
    return (
        placements.join(cell_stats, ["region", "cell"])
        .join(home_ranks, ["region", "home"], "left")
        .where(F.col("distance") <= F.col("reach") + radius + DISTANCE_TOLERANCE)
        .where("home IS NULL OR home_rank <= rank")
        .selectExpr(
            "region AS parent",
            "region || '/' || cell AS region",
            "set_id",
            "cell <=> home AS resident",
            "distance",
        )
    )


def partition(
    initial_regions: DataFrame,
    sets: DataFrame,
    radius: float,
    leaf_sets: int,
    store: Materializer,
) -> DataFrame:
    """Recursively split each ``region`` of ``initial_regions`` and return the leaves' members.

    A cell is a leaf if it has at most ``leaf_sets`` residents, or if it is barely smaller than its
    parent, as happens with near duplicates of one text. ``sets`` has the ``shingles`` of each
    ``set_id`` and its ``load``, the fraction of a task's capacity that it uses.
    """
    loads = sets.select("set_id", "load")
    size_aggs = F.expr("count(*) AS population"), F.expr("ceil(sum(load)) AS slices")
    members = initial_regions.withColumn("resident", F.lit(True))
    leaves = []
    regions = store(members.join(loads, "set_id").groupBy("region").agg(*size_aggs))
    while True:
        placements = _placements(members, regions, sets, radius, store)
        members = store(_get_cell_members(placements, radius, store))
        regions = store(
            members.join(loads, "set_id")
            .groupBy("parent", "region")
            .agg(*size_aggs, F.count_if("resident").alias("residents"))
            .where(F.col("residents") > leaf_sets)
            .join(
                regions.selectExpr("region AS parent", "population AS before"), "parent"
            )
            .where(F.col("population") <= F.col("before") * _MAX_SPLIT_RATIO)
            .select("region", "population", "slices")
        )
        leaves.append(members.join(regions, "region", "left_anti").drop("parent"))
        if regions.isEmpty():
            return reduce(DataFrame.union, leaves)
        members = members.join(regions, "region", "left_semi")
