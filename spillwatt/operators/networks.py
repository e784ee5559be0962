"""Graph analysis of plant ID changes and of companies linked by joint plant ownership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.parsing import parse_plant_code
from spillwatt.operators import graph
from spillwatt.operators.joins import join_lookup, with_group_aggregates
from spillwatt.operators.samples import filter_identified
from spillwatt.session import materialize


def group_linked_plant_ids(samples: DataFrame) -> DataFrame:
    """Group plant IDs into connected components linked by shared regulator codes."""
    codes = materialize(
        filter_identified(samples)
        .select("id_ons", parse_plant_code().alias("ceg"))
        .distinct()
    )
    edges = graph.build_star_edges(codes, "id_ons", "ceg")
    labeled_codes = materialize(graph.with_component(codes, "id_ons", edges))
    groups = labeled_codes.groupBy("component").agg(
        F.expr("min(id_ons) AS group_id"),
        F.expr("count(DISTINCT id_ons) AS group_ids"),
        F.expr("count(DISTINCT ceg) AS group_codes"),
    )
    return join_lookup(
        labeled_codes.drop("ceg").distinct(), groups, ["component"]
    ).drop("component")


def group_linked_owners(
    stakes: DataFrame, borrowers: DataFrame, min_ownership_pct: float = 20
) -> DataFrame:
    """Group companies linked by joint ownership and sum each group's bond debt.

    Companies are linked when each holds at least ``min_ownership_pct`` percent of the same plant.
    """
    stakes = materialize(stakes)
    edges = graph.build_star_edges(
        stakes.where(f"ownership_pct >= {min_ownership_pct}"), "cnpj", "ceg"
    )
    labeled_stakes = materialize(graph.with_component(stakes, "cnpj", edges))
    members = labeled_stakes.select("cnpj", "component").distinct()
    groups = (
        members.join(borrowers, "cnpj", "left")
        .groupBy("component")
        .agg(
            F.expr("min(cnpj) AS group_id"),
            F.expr("count(*) AS group_companies"),
            F.expr(
                "CAST(zeroifnull(sum(bond_debt)) AS DECIMAL(28,2)) AS group_bond_debt"
            ),
        )
    )
    plant_counts = labeled_stakes.groupBy("component").agg(
        F.expr("count(DISTINCT ceg) AS group_plants")
    )
    return join_lookup(
        members, groups.join(plant_counts, "component"), ["component"]
    ).select("cnpj", "group_id", "group_companies", "group_plants", "group_bond_debt")


def compute_distress_distance(
    stakes: DataFrame, distressed_owners: DataFrame
) -> DataFrame:
    """Count the hops (jointly owned plants) from each owner to the nearest distressed owner.

    Owners and shared plants form a bipartite graph, so a plant adds one edge per owner instead of
    one per pair of owners. One owner-to-owner hop is therefore two edges.
    """
    stakes = materialize(stakes.select("ceg", "cnpj"))
    joint_stakes = with_group_aggregates(
        stakes, ["ceg"], F.expr("count(*) AS owners")
    ).where("owners > 1")
    owners = stakes.select("cnpj").distinct()
    nearest_sources = graph.find_nearest_sources(
        joint_stakes.selectExpr("cnpj AS a", "concat('plant ', ceg) AS b"),
        owners.join(distressed_owners, "cnpj", "left_semi"),
    )
    distances = nearest_sources.selectExpr(
        "node AS cnpj", "int(steps div 2) AS hops", "origin AS nearest_cnpj"
    )
    return owners.join(distances, "cnpj", "left")
