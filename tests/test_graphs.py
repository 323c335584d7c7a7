"""Tests for graph jobs and operators against dense linear algebra, brute force and graphs with known structure."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from casewatch.operators import graphs
from casewatch.operators.communities import find_communities
from casewatch.plans import comedication, vocabulary
from casewatch.plans.sql import load_statements
from tests.support import feed_model as model
from tests.support.datasets import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)

JOBS = [
    comedication.comedication_rank,
    comedication.comedication_communities,
    vocabulary.drug_synonym_groups,
]


@pytest.fixture(scope="module")
def results(spark, data):
    return data.run(spark, JOBS)


@pytest.fixture(scope="module")
def edges(data):
    rows = data.sql(load_statements()["comedication_edges"])
    return [
        (r["suspect_drug"], r["co_drug"], r["co_occurrences"])
        for r in rows
        if r["suspect_drug"] != r["co_drug"]
    ]


def assert_page_rank(rows, edges):
    indices = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(indices), len(indices)))
    for source, target, weight in edges:
        weights[indices[source], indices[target]] = weight
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(indices)) - 0.85 * transitions.T, np.full(len(indices), 0.15)
    ) / len(indices)
    assert len(rows) == len(indices)
    for node, in_weight, out_weight, score in (row.values() for row in rows):
        assert (in_weight, out_weight) == (
            weights[:, indices[node]].sum(),
            weights[indices[node]].sum(),
        )
        assert score == pytest.approx(expected[indices[node]], rel=1e-3)
    assert sum(row["score"] for row in rows) == pytest.approx(1 if rows else 0)


def group_members_by_label(rows, member_col, label_col):
    return {
        frozenset(r[member_col] for r in group)
        for group in model.group_by(rows, lambda r: r[label_col]).values()
    }


def modularity(edges, labels):
    total_weight = sum(weight for _, _, weight in edges)
    volumes = Counter()
    for a, b, weight in edges:
        volumes[labels[a]] += weight
        volumes[labels[b]] += weight
    internal_weight = sum(weight for a, b, weight in edges if labels[a] == labels[b])
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


def test_comedication_rank(results, edges):
    assert_page_rank(results[comedication.comedication_rank], edges)


def test_page_rank_handles_sharded_hub_rank_sink_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "SHARD_EDGES", 2)
    edges = [("hub", f"leaf{n}", n + 1) for n in range(9)] + [
        ("leaf0", "x", 1),
        ("x", "y", 2),
        ("y", "x", 5),
        ("leaf1", "hub", 1),
    ]
    assert_page_rank(
        collect_dicts(
            graphs.page_rank(
                spark.createDataFrame(
                    edges, "source string, target string, weight long"
                )
            )
        ),
        edges,
    )


def test_comedication_communities(results, edges, data, given):
    rows = results[comedication.comedication_communities]
    labels = {row["generic_name"]: row["community"] for row in rows}
    sizes = Counter(labels.values())
    weights = Counter()
    internal_weights = Counter()
    for a, b, weight in edges:
        weights.update({a: weight, b: weight})
        internal_weights.update(
            {a: weight, b: weight} if labels[a] == labels[b] else {}
        )
    expected = [
        {
            "generic_name": name,
            "community": labels[name],
            "community_size": sizes[labels[name]],
        }
        | {
            "weight": weights[name],
            "inside_share": internal_weights[name] / weights[name],
        }
        for name in weights
    ]
    assert_same_rows(rows, expected)
    assert all(
        labels[label] == label and weights[label] >= weights[name]
        for name, label in labels.items()
    )
    if data is given:
        assert modularity(edges, labels) > 0.25


def test_recovers_planted_communities_despite_hub_node(spark):
    rng = random.Random(3)
    groups = [[f"{group}-{member}" for member in range(15)] for group in range(8)]
    nodes = sum(groups, [])
    edges = [
        (a, b, rng.randint(2, 6))
        for group in groups
        for a, b in combinations(group, 2)
        if rng.random() < 0.6
    ]
    edges += [(*rng.sample(nodes, 2), 1) for _ in range(300)] + [
        ("hub", node, 5) for node in nodes
    ]
    rows = collect_dicts(
        find_communities(
            spark.createDataFrame(edges, "a string, b string, weight long")
        ).where("node != 'hub'")
    )
    assert group_members_by_label(rows, "node", "community") == set(
        map(frozenset, groups)
    )


def test_synonym_groups(results, data):
    names_per_entry = {
        frozenset(
            map(
                model.tidy,
                model.get_string_list(entry, "brand_name")
                + model.get_string_list(entry, "generic_name"),
            )
        )
        - {""}
        for record in model.raw_records(data)
        if record.well_formed
        for entry in model.entries(record.document, "drug")
    }
    expected = [
        {"name": name, "group_name": min(group), "group_size": len(group)}
        for group in model.connected_components(names_per_entry)
        for name in group
    ]
    assert_same_rows(results[vocabulary.drug_synonym_groups], expected)


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(1000)] + [(5000, 5001 + n) for n in range(1000)]
    edges += [tuple(rng.sample(range(9000, 9400), 2)) for _ in range(200)]
    rows = collect_dicts(
        graphs.connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert len(rows) == len({node for edge in edges for node in edge})
    assert group_members_by_label(
        rows, "node", "component"
    ) == model.connected_components(edges)


def test_find_reachable_nodes_returns_shortest_distances_and_handles_cycles(spark):
    cycle_edges = [(n, (n + 1) % 12) for n in range(12)]
    edges_df = spark.createDataFrame(
        [*cycle_edges, (0, 5), (3, 3), (99, 0)], "source long, target long"
    )
    start_nodes_df = spark.createDataFrame(
        [("a", 0), ("b", 50)], "origin string, node long"
    )
    expected = [("a", node, node if node < 5 else node - 4) for node in range(12)] + [
        ("b", 50, 0)
    ]
    assert (
        collect_sorted_tuples(graphs.find_reachable_nodes(start_nodes_df, edges_df))
        == expected
    )
