"""Community detection on a weighted graph by Louvain-style modularity optimization (Blondel et al., 2008).

Plain label propagation is unsuitable: a few drugs co-occur with nearly all others, so their label would spread to
the whole graph. Modularity only rewards edge weight above what is expected from the strengths of the endpoints.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casewatch.functions import exprs
from casewatch.sources.scratch import materialize_lookup, materialize

# Tolerance for floating-point differences in modularity caused by summation order.
_EPSILON = 1e-12


class _CommunityAssignment(NamedTuple):
    """An assignment and its modularity. `nodes` has `node`, `strength`, `community` and the `preferred` community."""

    nodes: DataFrame
    modularity: float


def find_communities(
    edges: DataFrame, resolution: float = 1.0, min_gain: float = 0.0
) -> DataFrame:
    """Detect communities in an undirected graph with edges `a`, `b`, `weight`. Duplicate edges are allowed.

    Returns `node`, `community` (labelled by its strongest node), the node's `strength`, and the part of it that
    is `inside` the community. Two steps alternate while modularity improves by more than `min_gain`: merging
    communities and reassigning single nodes. A step that lowers modularity is discarded. The algorithm is
    deterministic. A `resolution` above 1 gives smaller communities.
    """
    # Key nodes by a 64-bit hash during iteration, which is much cheaper to join and sort than a name.
    directed_edges = materialize(
        edges.where("a != b")
        .selectExpr("weight", "stack(2, a, b, b, a) AS (name, other_name)")
        .groupBy(
            "name", *exprs("xxhash64(name) AS node", "xxhash64(other_name) AS other")
        )
        .agg(expr("sum(weight) AS weight"))
    )
    strengths = materialize(
        directed_edges.groupBy("name", "node").agg(expr("sum(weight) AS strength"))
    )
    total_strength = (
        strengths.selectExpr("CAST(sum(strength) AS double)").first()[0] or 1.0
    )
    # The expected weight between nodes or communities with strengths s and t is s * t * density.
    density = f"{resolution / total_strength!r}D"
    best = _CommunityAssignment(
        strengths.selectExpr("node", "strength", "node AS community"), -1.0
    )

    def try_assignment(membership: DataFrame) -> bool:
        nonlocal best
        nodes = _evaluate_moves(directed_edges, membership, density)
        candidate = _CommunityAssignment(
            nodes, (nodes.selectExpr("sum(surplus)").first()[0] or 0.0) / total_strength
        )
        gain = candidate.modularity - best.modularity
        if gain > _EPSILON:
            best = candidate
        return gain > min_gain + _EPSILON

    while try_assignment(_merge_communities(directed_edges, best.nodes, density)):
        while try_assignment(
            best.nodes.selectExpr("node", "strength", "preferred AS community")
        ):
            continue

    named_nodes = best.nodes.join(strengths.drop("strength"), "node")
    labels = materialize_lookup(
        named_nodes.groupBy("community").agg(
            expr("min_by(name, struct(-strength, name)) AS label")
        )
    )
    return named_nodes.join(labels, "community").selectExpr(
        "name AS node", "label AS community", "strength", "inside"
    )


def _merge_communities(
    directed_edges: DataFrame, nodes: DataFrame, density: str
) -> DataFrame:
    """Merge each community into its highest-gain neighbour if that is stronger, following up to three parent links."""
    volumes = _community_volumes(nodes)
    is_stronger = (
        "parent_volume > volume OR (parent_volume = volume AND parent < community)"
    )
    parents = materialize_lookup(
        directed_edges.join(nodes.select("node", "community"), "node")
        .join(nodes.selectExpr("node AS other", "community AS parent"), "other")
        .where("community != parent")
        .groupBy("community", "parent")
        .agg(expr("sum(weight) AS weight"))
        .join(volumes, "community")
        .join(volumes.toDF("parent", "parent_volume"), "parent")
        .selectExpr(
            "*",
            f"weight - {density} * volume * parent_volume AS gain",
            f"{is_stronger} AS is_stronger",
        )
        .where("gain > 0")
        .groupBy("community")
        .agg(expr("max(struct(gain, is_stronger, parent)) AS partner"))
        .where("partner.is_stronger")
        .select("community", "partner.parent")
    )
    return materialize(
        nodes.join(parents, "community", "left")
        .join(parents.toDF("parent", "grandparent"), "parent", "left")
        .join(parents.toDF("grandparent", "root"), "grandparent", "left")
        .selectExpr(
            "node",
            "strength",
            "coalesce(root, grandparent, parent, community) AS community",
        )
    )


def _evaluate_moves(
    directed_edges: DataFrame, nodes: DataFrame, density: str
) -> DataFrame:
    """Score each node against its own and adjacent communities to find its best move and its modularity `surplus`."""
    community_edges = directed_edges.join(
        nodes.selectExpr("node AS other", "community"), "other"
    ).select("node", "community", "weight")
    return materialize(
        community_edges.union(nodes.selectExpr("node", "community", "0"))
        .groupBy("node", "community")
        .agg(expr("sum(weight) AS weight"))
        .join(_community_volumes(nodes), "community")
        .join(nodes.withColumnRenamed("community", "home"), "node")
        .selectExpr(
            "*",
            f"weight - {density} * strength * (volume - IF(community = home, strength, 0)) AS gain",
        )
        .groupBy("node", "strength", "home")
        .agg(
            *exprs(
                "min_by(community, struct(-gain, community != home, community)) AS preferred",
                "sum(weight) FILTER (WHERE community = home) AS inside",
                f"sum(weight - {density} * strength * volume) FILTER (WHERE community = home) AS surplus",
            )
        )
        .withColumnRenamed("home", "community")
    )


def _community_volumes(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("community").agg(expr("sum(strength) AS volume"))
