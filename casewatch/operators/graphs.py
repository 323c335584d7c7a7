"""Iterative graph algorithms built from joins and aggregations.

Each algorithm runs to convergence and materializes its state after every pass, so losing an executor costs at most
one pass. Neighbours are aggregated rather than collected into lists, so the edges of a high-degree node are
combined before the shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from casewatch.functions import exprs
from casewatch.sources.scratch import materialize_lookup, materialize

# PageRank splits the outgoing edges of a high-degree node into shards of about this size.
SHARD_EDGES = 100_000

# Number of PageRank or breadth-first search steps chained into one job.
_STEPS_PER_PASS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` (labelled by one of its nodes) for every node with an edge `a`, `b` to another.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest hash
    within two hops. The graph shrinks geometrically, so a chain of n nodes takes about log n passes.
    """
    contractions: list[DataFrame] = []
    edges = materialize(_to_undirected(edges))
    while not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
        )
        min_hash_leader = expr(
            f"min_by(leader, struct(xxhash64(leader, {len(contractions)}), leader)) AS leader"
        )
        one_hop_leaders = (
            adjacency.selectExpr("node AS other", "other AS leader")
            .groupBy("other")
            .agg(min_hash_leader)
        )
        leaders = materialize_lookup(
            adjacency.join(materialize_lookup(one_hop_leaders), "other")
            .groupBy("node")
            .agg(min_hash_leader)
        )
        contractions.append(leaders)
        contracted = edges.join(leaders.toDF("a", "leader_a"), "a").join(
            leaders.toDF("b", "leader_b"), "b"
        )
        edges = materialize(
            _to_undirected(contracted.selectExpr("leader_a AS a", "leader_b AS b"))
        )

    components = contractions.pop() if contractions else edges
    for leaders in reversed(contractions):
        resolved = leaders.join(components.toDF("leader", "final"), "leader", "left")
        components = resolved.selectExpr("node", "coalesce(final, leader)")
    return components.toDF("node", "component")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return `node`, `in_weight`, `out_weight` and PageRank `score` for directed edges `source`, `target`, `weight`.

    The random walk always teleports from dangling nodes, so the scores are proportional to the solution of
    x = 1 + damping * P'x. The inverse of that system is non-negative, so the largest change in a step bounds
    the relative error of every score. Iteration stops when that bound is within `tolerance`.
    """
    edges = materialize(edges)
    nodes = materialize_lookup(
        edges.selectExpr(
            "stack(2, source, 0L, weight, target, weight, 0L) AS (node, incoming, outgoing)"
        )
        .groupBy("node")
        .agg(
            *exprs("sum(incoming) AS in_weight", "sum(outgoing) AS out_weight"),
            expr(f"int(1 + count_if(outgoing > 0) DIV {SHARD_EDGES}) AS shards"),
        )
    )
    outgoing = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).selectExpr(
        "source AS node",
        "int(pmod(xxhash64(target), shards)) AS shard",
        "target",
        f"{damping}D * weight / out_weight AS chance",
    )
    # A self-loop with a null `chance` carries each node's row forward, so each step reads the scores only once.
    transitions = materialize(
        outgoing.union(nodes.selectExpr("node", "0", "node", "NULL"))
    )

    scores = nodes.selectExpr("node", "shards", "1D AS x0")
    error = float("inf")
    # Normalizing the scores to sum to 1 can double their error.
    while error > tolerance / 2.1:
        for step in range(_STEPS_PER_PASS):
            scores = _power_iteration_step(scores, transitions, step)
        scores, error = _extrapolate(materialize(scores))
    total = scores.selectExpr("sum(x0)").scalar()
    return nodes.join(scores, "node").select(
        "node", "in_weight", "out_weight", (col("x0") / total).alias("score")
    )


def find_reachable_nodes(start: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from all origins at once.

    `start` has `origin` and `node`, and the materialized `edges` have `source` and `target`. Returns each `origin`
    and reachable `node`, with the shortest distance as `steps`. Only the frontier (`age` 0) is expanded.
    """
    visited = start.selectExpr("origin", "node", "0 AS age")
    depth = 0
    while depth == 0 or not visited.where("age = 0").isEmpty():
        for _ in range(_STEPS_PER_PASS):
            visited = (
                visited.join(edges, expr("node = source AND age = 0"), "left")
                .selectExpr(
                    "origin", "stack(2, node, age + 1, target, 0) AS (node, age)"
                )
                .where("node IS NOT NULL")
                .groupBy("origin", "node")
                .agg(expr("max(age) AS age"))
            )
        visited = materialize(visited)
        depth = depth + _STEPS_PER_PASS
    return visited.selectExpr("origin", "node", f"{depth} - age AS steps")


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _power_iteration_step(
    scores: DataFrame, transitions: DataFrame, step: int
) -> DataFrame:
    """Append the next iterate to each node's score columns x0 ... x<step>."""
    passthrough_exprs = (
        f"max({column}) FILTER (WHERE chance IS NULL) AS {column}"
        for column in scores.columns[1:]
    )
    return (
        scores.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
        .join(transitions, ["node", "shard"])
        .groupBy(expr("target AS node"))
        .agg(
            *exprs(
                *passthrough_exprs,
                f"1 + coalesce(sum(x{step} * chance), 0) AS x{step + 1}",
            )
        )
    )


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Apply reduced rank extrapolation to the iterates of one pass and return the scores and an error bound.

    Drugs that only link to each other form rank sinks, which make plain power iteration converge very slowly. The
    extrapolation is only used if its L1 residual is below the last iterate's, so it never slows convergence.
    """
    deltas = [f"(x{step + 1} - x{step})" for step in range(_STEPS_PER_PASS)]
    dot_products = ", ".join(
        f"coalesce(sum({left} * {right}), 0)" for left in deltas for right in deltas
    )
    gram = np.reshape(
        iterates.selectExpr(f"array({dot_products})").first()[0], (len(deltas), -1)
    )
    coefficients = np.linalg.solve(
        gram + np.diag(1e-12 * gram.diagonal() + 1e-30), np.ones(len(deltas))
    )
    weights = (coefficients / coefficients.sum()).tolist()

    extrapolated = " + ".join(
        f"{weight!r}D * x{step + 1}" for step, weight in enumerate(weights)
    )
    extrapolated_delta = " + ".join(
        f"{weight!r}D * {delta}" for weight, delta in zip(weights, deltas)
    )
    candidates = {extrapolated: extrapolated_delta, f"x{_STEPS_PER_PASS}": deltas[-1]}
    norms = (
        f"array(coalesce(sum(abs({delta})), 0), coalesce(max(abs({delta})), 0))"
        for delta in candidates.values()
    )
    (_, error), best = min(zip(iterates.selectExpr(*norms).first(), candidates))
    return iterates.selectExpr("node", "shards", f"{best} AS x0"), error
