"""Connected components and nearest sources in undirected graphs with hubs and long chains.

Label propagation takes one Spark job per edge of the longest chain. Instead, components are found
by contracting the graph with joins until no edges remain, which takes a logarithmic number of
iterations (Bögeholz et al., "In-database connected component analysis", ICDE 2020). Distances are
computed block by block (Tian et al., "From think like a vertex to think like a graph", VLDB 2013),
so that one iteration traverses a whole block. Graphs of every size use the same code path.

Edges have two columns of the same type, ``a`` and ``b``. Every iteration is materialized to shared
storage.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.operators import graph_blocks
from spillwatt.operators.joins import small_broadcasts, with_group_aggregates
from spillwatt.session import Materializer, interim_tables, materialize

EDGES_PER_BLOCK = 250_000
_MIN_BLOCKS = 3


def build_star_edges(
    memberships: DataFrame, member_column: str, *group_keys: str
) -> DataFrame:
    """Link each member to its group's minimum, giving the same components as all-pairs edges."""
    members = memberships.select(member_column, *group_keys).dropna()
    return (
        with_group_aggregates(members, group_keys, F.min(member_column))
        .drop(*group_keys)
        .toDF("a", "b")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _build_cluster_hierarchy(
    edges: DataFrame, checkpoint: Materializer, level: int = 0
) -> DataFrame:
    """Return each ``node`` with its nested ``clusters``, starting from its connected component.

    Every node picks as its leader the neighbour, or itself, with the lowest hash. Merging nodes by
    leader shrinks the graph by a constant factor. The first iteration uses the lowest node id
    instead, which contracts a star from ``build_star_edges`` in one step.
    """
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    lowest_hash_sql = f"min_by(choice, struct(xxhash64(choice, {level}), choice))"
    leader = F.expr(lowest_hash_sql if level else "min(choice)").alias("leader")
    leaders = checkpoint(candidates.groupBy("node").agg(leader))
    contracted = checkpoint(
        _simplify_edges(
            edges.join(leaders.toDF("a", "leader_a"), "a")
            .join(leaders.toDF("b", "leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )
    )
    if contracted.isEmpty():
        return leaders.selectExpr("node", "array(leader) AS clusters")
    ancestors = _build_cluster_hierarchy(contracted, checkpoint, level + 1).toDF(
        "leader", "above"
    )
    return leaders.join(ancestors, "leader", "left").selectExpr(
        "node", "array_append(coalesce(above, array()), leader) AS clusters"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its members."""
    with interim_tables(edges.sparkSession) as checkpoint:
        hierarchy = _build_cluster_hierarchy(
            checkpoint(_simplify_edges(edges)), checkpoint
        )
        return materialize(hierarchy.selectExpr("node", "clusters[0] AS component"))


def with_component(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's ``node``. Isolated nodes use their own id."""
    labelled = rows.join(
        find_connected_components(edges).withColumnRenamed("node", node), node, "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node))


def _partition_edges(
    edges: DataFrame, block_edges: int, checkpoint: Materializer
) -> DataFrame:
    """Partition edges into blocks of similar size, splitting only clusters larger than a block."""
    num_edges = edges.count()
    num_blocks = max(_MIN_BLOCKS, math.ceil(num_edges / block_edges))
    hierarchy = _build_cluster_hierarchy(edges, checkpoint).toDF("a", "clusters")
    nodes = checkpoint(edges.groupBy("a").count().join(hierarchy, "a"))
    memberships = nodes.selectExpr(
        "a", "count", "posexplode(clusters) AS (depth, cluster)"
    )
    cluster_sizes = memberships.groupBy("depth", "cluster").agg(
        F.sum("count").alias("size")
    )
    # Safe to broadcast: each depth has fewer oversized clusters than there are blocks. They always
    # form a prefix of a node's cluster list.
    oversized = F.broadcast(
        checkpoint(cluster_sizes.where(F.col("size") * num_blocks > num_edges))
    )
    cut_depths = (
        memberships.join(oversized, ["depth", "cluster"])
        .groupBy("a")
        .agg(F.expr("count(*) AS cut"))
    )
    largest_fitting_sql = (
        "if(cut <=> size(clusters), NULL, slice(clusters, 1, ifnull(cut, 0) + 1))"
    )
    assignments = nodes.join(cut_depths, "a", "left").selectExpr(
        "a", f"{largest_fitting_sql} AS piece"
    )
    partition_key = F.coalesce("piece", F.array("a", "b"))
    partitioned = edges.join(checkpoint(assignments), "a").repartitionByRange(
        num_blocks, partition_key
    )
    return checkpoint(partitioned.selectExpr("spark_partition_id() AS block", "a", "b"))


def _spread(blocks: DataFrame, seeds: DataFrame) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(seeds.groupBy("block"))
    schema = "node string, steps int, origin string, via int"
    return cogrouped.applyInArrow(graph_blocks.spread, schema)


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Find the nearest source (``origin``) and hop count (``steps``) for each reachable ``node``.

    Node ids are strings, and ``sources`` has a single column of them. Ties go to the lowest source
    id. A task holds at most about twice ``block_edges`` edges.
    """
    best_labels = (
        sources.toDF("node")
        .selectExpr("node", "0 AS steps", "node AS origin")
        .distinct()
    )
    with small_broadcasts(edges.sparkSession), interim_tables(
        edges.sparkSession
    ) as checkpoint:
        blocks = _partition_edges(
            checkpoint(_simplify_edges(edges)), block_edges, checkpoint
        )
        members = checkpoint(
            blocks.selectExpr("block", "explode(array(a, b)) AS node").distinct()
        )
        seeds = best_labels.join(members, "node")
        while not (seeds := checkpoint(seeds)).isEmpty():
            candidates = _spread(blocks.join(seeds, "block", "left_semi"), seeds)
            # ``via`` is the block that produced a label. Existing labels get -1, so they win ties.
            labels = checkpoint(
                candidates.union(best_labels.selectExpr("*", "-1 AS via"))
                .groupBy("node")
                .agg(F.expr("min(struct(steps, origin, via)) AS label"))
                .select("node", "label.*")
            )
            best_labels = labels.drop("via")
            seeds = (
                labels.where("via >= 0")
                .join(members, "node")
                .where("block <> via")
                .drop("via")
            )
        return materialize(best_labels)
