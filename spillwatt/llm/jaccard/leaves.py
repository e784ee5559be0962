"""Exact similarity join within leaf regions, without emitting a row per pair.

A leaf's members are bucketed into shells by distance to its pivot. For each pair of shells, the
triangle inequality proves that all their pairs are linked, proves that none are, or is
inconclusive. Only inconclusive shell pairs are compared, in tiles of one block against another, so
that even a very large leaf is spread over many tasks.

Each output row has a ``set_id``, a ``partner`` in the same connected component, and ``links``, a
partial count of the set's links to documents of other sets.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.llm.arrays import Ragged, to_numpy
from spillwatt.llm.jaccard.sets import compute_overlap_sizes
from spillwatt.llm.jaccard.voronoi import DISTANCE_TOLERANCE
from spillwatt.llm.screening import join_stored
from spillwatt.llm.tasks import bind_group_function
from spillwatt.operators.joins import with_group_aggregates
from spillwatt.session import Materializer

_NUM_SHELLS = 16
_LINK_SCHEMA = "set_id bigint, partner bigint, links bigint"


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and pointer jumping."""
    roots = np.arange(size)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _join_tile(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Join the two blocks of a tile, or self-join the single block of a diagonal tile."""
    if tile["row"][0] == tile["column"][0]:
        blocks = [tile]
    else:
        blocks = [tile.filter(tile["lower"]), tile.filter(pc.invert(tile["lower"]))]
    sets = [Ragged.of(block["shingles"]) for block in blocks]
    intersection, union = compute_overlap_sizes(sets[0], sets[-1])
    adjacency = intersection * threshold.denominator >= union * threshold.numerator
    if len(blocks) == 1:
        np.fill_diagonal(adjacency, False)
    block_counts = [
        adjacency @ to_numpy(blocks[-1]["copies"]),
        to_numpy(blocks[0]["copies"]) @ adjacency,
    ]
    set_ids = np.concatenate([to_numpy(block["set_id"]) for block in blocks])
    left, right = np.nonzero(adjacency)
    roots = _find_component_roots(
        len(set_ids), left, right + len(set_ids) - blocks[-1].num_rows
    )
    link_counts = np.concatenate(block_counts[: len(blocks)])
    result = pa.table(
        {"set_id": set_ids, "partner": set_ids[roots], "links": link_counts}
    )
    return result.filter(link_counts > 0)


def _find_candidate_shell_pairs(
    members: DataFrame, radius: float, count_links: bool, store: Materializer
) -> DataFrame:
    """Pair each shell with every ``other`` in its region that may match. The result is small."""
    shells = store(
        members.groupBy("region", "shell", "resident").agg(
            F.min("distance").alias("near"),
            F.max("distance").alias("far"),
            F.min("set_id").alias("first"),
            F.sum("copies").alias("copies"),
            F.ceil(F.sum("load")).alias("blocks"),
        )
    )
    # Two sets linked to the pivot are in the same component, even without a direct link.
    distance_bound = F.expr(
        "far + other.far" if count_links else "greatest(far, other.far)"
    )
    return store(
        shells.join(shells.selectExpr("region", "struct(*) AS other"), "region")
        .where("resident OR other.resident")
        .where(
            F.expr("greatest(near - other.far, other.near - far)")
            <= radius + DISTANCE_TOLERANCE
        )
        .withColumn("proven", distance_bound <= radius - DISTANCE_TOLERANCE)
        .select("region", "shell", "blocks", "other", "proven")
    )


def links(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    count_links: bool,
    store: Materializer,
) -> DataFrame:
    """Return edges connecting each region's linked pairs that include at least one resident.

    The ``links`` counts are accurate only when ``count_links`` is true.
    """
    radius = float(1 - threshold)
    members = members.join(sets.select("set_id", "copies", "load"), "set_id")
    # Skip distance bucketing when the region fits in one task, as it would only add tiles.
    distance_bucket_expr = f"if(total > 1, floor(distance * {_NUM_SHELLS}), 0)"
    members = with_group_aggregates(members, ["region"], F.sum("load").alias("total"))
    members = store(
        members.withColumn(
            "shell", F.expr(f"2 * {distance_bucket_expr} + int(resident)")
        )
    )
    candidates = members.join(
        _find_candidate_shell_pairs(members, radius, count_links, store),
        ["region", "shell"],
    )
    proven_links = candidates.where("proven").selectExpr(
        "set_id",
        "other.first AS partner",
        "other.copies - if(shell = other.shell, copies, 0) AS links",
    )
    tile_assignments = store(
        candidates.where("NOT proven")
        .withColumn("own", F.expr("(shell << 32) + pmod(xxhash64(set_id), blocks)"))
        .withColumn("block", F.expr("explode(sequence(0, other.blocks - 1))"))
        .withColumn("theirs", F.expr("(other.shell << 32) + block"))
        .selectExpr(
            "set_id",
            "copies",
            "region",
            "own <= theirs AS lower",
            "least(own, theirs) AS row",
            "greatest(own, theirs) AS column",
        )
    )
    computed_links = (
        join_stored(
            sets.select("set_id", "shingles"),
            tile_assignments,
            ["set_id"],
            "inner",
            128,
            step=True,
        )
        .groupBy("region", "row", "column")
        .applyInArrow(bind_group_function(_join_tile, threshold), _LINK_SCHEMA)
    )
    return proven_links.union(computed_links)
