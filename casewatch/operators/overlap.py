"""Exact set similarity join: find sets in the same block and date window with Jaccard similarity of at least 0.5.

`sets` is a materialized table of `set_id`, `block`, `day` and distinct `items`. Each result row has the columns of
both sets, suffixed `_a` and `_b`, and their `jaccard`.

Candidates come from prefix filtering (Xiao et al., 2008). With items sorted by ascending frequency, the first third
of the smaller set and the first half of the larger must share an item. That item is used in the join key, so
frequent items rarely generate candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewatch.functions import exprs
from casewatch.operators.graphs import connected_components
from casewatch.operators.pairing import tiled_join
from casewatch.operators.similarity import with_jaccard
from casewatch.sources.scratch import materialize_lookup, materialize

# When more sets than this share a block, day and rare item, they are treated as a likely near-duplicate cluster.
FAMILY_SETS = 30

_JOIN_KEYS = ["token", "period"]


def find_overlapping_pairs(sets: DataFrame, max_days: int) -> DataFrame:
    """Return all pairs of similar sets that are at most `max_days` apart."""
    smaller, larger = _build_join_sides(sets, max_days)
    return _verify_candidates(
        _filter_candidates(tiled_join(smaller, larger, _JOIN_KEYS), max_days), sets
    )


def find_connecting_pairs(sets: DataFrame, max_days: int) -> DataFrame:
    """Return a subset of the matching pairs that yields the same connected components as all of them.

    Near-duplicates all match each other, producing a quadratic number of pairs. To avoid this, each set in a large
    group is first compared only with the group's representative, and representatives with those of nearby days. The
    resulting connected components form clusters (`family`), and only sets from different clusters are then paired.
    """
    smaller, larger = _build_join_sides(sets, max_days)
    large_groups = smaller.groupBy("token", "day_a").agg(
        *exprs("min(set_id_a) AS set_id_b", "count(*) AS sets")
    )
    large_groups = large_groups.where(f"sets > {FAMILY_SETS}")
    if large_groups.isEmpty():
        return _verify_candidates(
            _filter_candidates(tiled_join(smaller, larger, _JOIN_KEYS), max_days), sets
        )

    representatives = materialize_lookup(large_groups)
    nearby_representatives = representatives.selectExpr(
        "token", f"explode(sequence(day_a, day_a + {max_days}))", "set_id_b"
    )
    members = smaller.select("token", "day_a", "set_id_a").union(nearby_representatives)
    star_edges = materialize(
        _verify_candidates(
            members.join(representatives, ["token", "day_a"]).where(
                "set_id_a != set_id_b"
            ),
            sets,
        )
    )
    clusters = materialize_lookup(
        connected_components(star_edges.selectExpr("set_id_a AS a", "set_id_b AS b"))
    )

    def with_cluster_id(df: DataFrame, side: str) -> DataFrame:
        joined = df.join(
            clusters.toDF(f"set_id_{side}", "family"), f"set_id_{side}", "left"
        )
        return materialize(
            joined.selectExpr(
                *df.columns, f"coalesce(family, set_id_{side}) AS family_{side}"
            )
        )

    smaller = with_cluster_id(smaller, "a")
    larger = with_cluster_id(larger, "b")
    cluster_keys = smaller.select(*_JOIN_KEYS, "family_a").distinct()
    probes = materialize(
        tiled_join(cluster_keys, larger, _JOIN_KEYS).where("family_a != family_b")
    )
    cross_cluster_pairs = tiled_join(smaller, probes, [*_JOIN_KEYS, "family_a"])
    return _verify_candidates(
        _filter_candidates(cross_cluster_pairs, max_days), sets
    ).unionByName(star_edges)


def _build_join_sides(sets: DataFrame, max_days: int) -> tuple[DataFrame, DataFrame]:
    """Build each set's join keys as the smaller set (index side, `_a`) and as the larger set (probe side, `_b`)."""
    items = sets.selectExpr(
        "set_id", "block", "day", "size(items) AS size", "explode(items) AS item"
    )
    prefix_tokens = materialize(
        items.join(materialize_lookup(items.groupBy("item").count()), "item")
        .selectExpr(
            "set_id",
            "day",
            "size",
            "xxhash64(block, item) AS token",
            "row_number() OVER (PARTITION BY set_id ORDER BY count, item) AS place",
        )
        .where("place <= size DIV 2 + 1")
    )
    period_days = 2 * max_days + 1
    index_period = f"floor(day / {period_days})"
    probe_periods = f"explode(sequence(floor((day - {max_days}) / {period_days}), floor((day + {max_days}) / {period_days})))"

    def build_side(df: DataFrame, side: str, period_expr: str) -> DataFrame:
        suffixed_cols = (
            f"{column} AS {column}_{side}" for column in ("set_id", "day", "size")
        )
        return df.selectExpr("token", f"{period_expr} AS period", *suffixed_cols)

    return build_side(
        prefix_tokens.where("place <= size DIV 3 + 1"), "a", index_period
    ), build_side(prefix_tokens, "b", probe_periods)


def _filter_candidates(candidates: DataFrame, max_days: int) -> DataFrame:
    """Keep pairs that are in canonical order and pass the set size and date window filters."""
    return (
        candidates.where("size_a < size_b OR (size_a = size_b AND set_id_a < set_id_b)")
        .where("size_b <= 2 * size_a")
        .where(f"abs(day_a - day_b) <= {max_days}")
    )


def _verify_candidates(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    return with_jaccard(candidates, sets).where("block_a = block_b AND jaccard >= 0.5")
