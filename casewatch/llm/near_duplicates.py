"""Near-duplicate detection using DartMinHash signatures, LSH banding and exact verification.

Texts whose signatures match in a whole band share an LSH bucket. Two such texts are connected by an edge if their
exact similarity (see `shingles`) meets the threshold, and clusters are the connected components. Candidate pairs are
never materialized:

1. Each bucket is assigned to the neighborhood of its most central text. A neighborhood is verified in bounded-size
   tiles that each include the center, and yields at most one edge per text. This resolves large groups of near
   duplicates.
2. If a neighborhood spans several tiles, cross-tile edges may be missing. Texts that overlap too little with other
   clusters to have such edges are pruned. The remaining texts outside the largest cluster are compared with all
   others, tile by tile.

This covers every pair that shares a bucket, with no cap on bucket size or candidates per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from casewatch.functions import exprs
from casewatch.llm.arrays import ragged_to_lists, offsets_to_row_indices, splitmix64
from casewatch.llm.corpus import row_digest, row_struct, sanitize_text
from casewatch.llm.darts import dart_minhash
from casewatch.llm.shingles import (
    max_match_weight,
    build_shingle_sets,
    find_spanning_edges,
)
from casewatch.llm.tasks import (
    SMALL_SLICE_BYTES,
    Batches,
    map_slices,
    with_computed_columns,
)
from casewatch.operators.graphs import connected_components
from casewatch.sources.scratch import materialize_lookup, materialize


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters. With the defaults, a pair exactly at the threshold shares a bucket with probability 0.99993.

    A tile holds about `tile_texts` texts, or fewer if their total weight exceeds `tile_weight`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5
    tile_texts: int = 128
    tile_weight: int = 500_000


def find_near_duplicate_clusters(
    docs: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the lowest id in the cluster), `class_size` and `kept` for every row of `docs`.

    Null text is treated as empty, and all texts without words form one cluster. Duplicate rows count toward
    `class_size` and get identical results. `class_id` is null only if every id in the cluster is null. Other columns
    are ignored.
    """
    doc_nodes, clusters = _cluster_documents(docs, config)
    return doc_nodes.join(clusters, "node", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(class_id, doc_id) <=> doc_id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Keep the row with the lowest id in each cluster, with all columns unchanged. Ties are broken by row hash."""
    _, clusters = _cluster_documents(docs, config)
    labeled = docs.select(row_struct(), _node_id()).join(clusters, "node", "left")
    min_id_rows = labeled.where("class IS NOT NULL AND row.doc_id <=> class_id")
    canonical = min_id_rows.groupBy("class").agg(
        min_by("row", row_digest(col("row"))).alias("row")
    )
    return (
        labeled.where("class IS NULL")
        .select("row")
        .union(canonical.select("row"))
        .select("row.*")
    )


def with_lsh_buckets(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Add or replace `weight` (the text's total shingle weight) and `buckets` (one hash per band)."""

    def compute_buckets(texts: pa.Array) -> dict[str, object]:
        sets = build_shingle_sets(texts, config.shingle_words)
        signatures = dart_minhash(sets, config.bands * config.band_rows)
        buckets = (
            splitmix64(signatures)
            .reshape(-1, config.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        return {
            "weight": sets.totals(),
            "buckets": ragged_to_lists(
                buckets, np.arange(len(texts) + 1) * config.bands
            ),
        }

    return with_computed_columns(
        docs,
        sanitize_text(),
        compute_buckets,
        "weight double, buckets array<bigint>",
        SMALL_SLICE_BYTES,
    )


def _node_id() -> Column:
    """Key graph nodes by text hash, so exact duplicates add no work and document ids need not be unique."""
    return unhex(md5(sanitize_text())).alias("node")


def _cluster_documents(
    docs: DataFrame, config: LshConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the `doc_id` and `node` of every row, and the `_summarize_clusters` result for those nodes."""
    texts = docs.select("doc_id", _node_id(), sanitize_text().alias("text"))
    bucketed = materialize(with_lsh_buckets(texts, config).drop("text"))
    members = _build_neighborhoods(bucketed, config)
    # Fetch each text from just one of its rows, so heavily duplicated texts don't become hot keys in this join.
    candidate_keys = materialize_lookup(
        members.selectExpr("node AS wanted_node", "doc_id AS wanted_id").distinct()
    )
    texts = texts.join(
        candidate_keys, expr("node = wanted_node AND doc_id <=> wanted_id"), "left_semi"
    )
    texts = materialize(texts.select("node", "text").distinct())

    hashed_tile = array(pmod(xxhash64("node"), col("tiles")))
    tiles = when(
        col("node") == col("centre"), expr("sequence(0, tiles - 1)")
    ).otherwise(hashed_tile)
    edges = _verify_candidates(
        members.select("node", "centre", tiles.alias("tiles")), texts, config
    )
    components = materialize(connected_components(edges))

    multi_tile_members = members.where("tiles > 1").drop("tiles")
    if not multi_tile_members.isEmpty():
        unresolved = _find_unresolved_members(
            multi_tile_members, components, texts, config
        )
        if not unresolved.isEmpty():
            components = _merge_clusters(
                components,
                _verify_candidates(
                    _assign_cross_cluster_tiles(unresolved, config), texts, config
                ),
            )
    return bucketed.select("doc_id", "node"), _summarize_clusters(bucketed, components)


def _summarize_clusters(doc_nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return `class`, `class_id` and `class_size` for every `node` whose cluster has more than one row."""
    nodes = materialize(
        doc_nodes.groupBy("node")
        .agg(*exprs("min(doc_id) AS doc_id", "count(*) AS copies"))
        .join(components, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .withColumn("class", coalesce("component", "node"))
    )
    sizes = materialize_lookup(
        nodes.groupBy("class").agg(
            *exprs("min(doc_id) AS class_id", "sum(copies) AS class_size")
        )
    )
    return materialize_lookup(
        nodes.join(sizes, "class").select("node", "class", "class_id", "class_size")
    )


def _build_neighborhoods(bucketed: DataFrame, config: LshConfig) -> DataFrame:
    """Return each `centre` with its members and number of `tiles`. A bucket's center is the text whose shared
    buckets have the largest total size."""
    member_cols = ["node", "weight", "doc_id"]
    texts = bucketed.groupBy("node", "weight", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    entries = texts.withColumn("bucket", explode("buckets"))
    shared_buckets = materialize_lookup(
        entries.groupBy("bucket").count().where("count > 1")
    )
    texts = materialize(
        entries.join(shared_buckets, "bucket")
        .groupBy(*member_cols)
        .agg(*exprs("sum(count) AS company", "collect_list(bucket) AS buckets"))
    )
    entries = texts.withColumn("bucket", explode("buckets"))
    centers = materialize_lookup(
        entries.groupBy("bucket").agg(
            expr("max_by(node, struct(company, node)) AS centre")
        )
    )
    members = materialize(
        entries.join(centers, "bucket").select("centre", *member_cols).distinct()
    )
    return members.join(
        materialize_lookup(
            members.groupBy("centre").agg(_tile_count(config).alias("tiles"))
        ),
        "centre",
    )


def _tile_count(config: LshConfig, predicate: str = "true") -> Column:
    load_sql = (
        f"greatest(1 / {config.tile_texts}, least(1, weight / {config.tile_weight}))"
    )
    return expr(f"ceil(coalesce(sum({load_sql}) FILTER (WHERE {predicate}), 0))")


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, config: LshConfig
) -> DataFrame:
    """Return the spanning edges (`a`, `b`) of each tile, using exact similarity.

    `assignments` lists the `tiles` that each `node` belongs to for a given `centre`.
    """

    def find_tile_edges(batches: Batches) -> Iterator[dict[str, object]]:
        for batch in batches:
            nodes, bounds = batch["nodes"].flatten(), np.cumsum(
                batch["nodes"].value_lengths().to_numpy()
            )
            sets = build_shingle_sets(batch["texts"].flatten(), config.shingle_words)
            edges = [
                (tile[a], tile[b])
                for tile in np.split(np.arange(len(nodes)), bounds[:-1])
                for a, b in find_spanning_edges(sets.take(tile), config.threshold)
            ]
            a, b = np.array(edges, np.int64).reshape(-1, 2).T
            yield {"a": nodes.take(a), "b": nodes.take(b)}

    tiles = (
        texts.join(materialize_lookup(assignments), "node")
        .select("node", "text", "centre", explode("tiles").alias("tile"))
        .repartition("centre", "tile")
        .groupBy("centre", "tile")
        .agg(collect_list(struct("node", "text")).alias("members"))
    )
    return map_slices(
        tiles.selectExpr("members.node AS nodes", "members.text AS texts"),
        find_tile_edges,
        "a binary, b binary",
    )


def _find_unresolved_members(
    multi_tile_members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: LshConfig,
) -> DataFrame:
    """Return members that could still match another cluster, flagging those `outside` the largest cluster."""
    members = materialize(
        multi_tile_members.join(components, "node", "left").withColumn(
            "class", coalesce("component", "node")
        )
    )
    exclusive_weights = _compute_exclusive_weights(
        members.select("node", "class").distinct(), texts, config
    )
    max_weight = max_match_weight(
        col("weight") - col("private"), col("weight"), config.threshold
    )
    candidates = (
        members.join(exclusive_weights, "node")
        .withColumn("reach", max_weight)
        .where(f"reach >= {config.threshold} * weight")
    )
    candidates = materialize(
        candidates.select("centre", "node", "class", "weight", "reach")
    )
    summary = (
        candidates.groupBy("centre", "class")
        .agg(*exprs("count(*) AS size", "min(weight) AS lightest"))
        .groupBy("centre")
        .agg(
            *exprs(
                "max_by(class, struct(size, class)) AS largest",
                "min(lightest) AS lightest",
            )
        )
    )
    candidates = candidates.join(materialize_lookup(summary), "centre").where(
        "reach >= lightest"
    )
    return materialize(
        candidates.selectExpr("centre", "node", "weight", "class != largest AS outside")
    )


def _compute_exclusive_weights(
    nodes: DataFrame, texts: DataFrame, config: LshConfig
) -> DataFrame:
    """Return a `private` weight for each `node` that no other cluster shares. It sums the shingles unique to the
    text and the shingles found in every text of its cluster but nowhere else."""

    def aggregate_shingles(batches: Batches) -> Iterator[dict[str, object]]:
        for batch in batches:
            sets = build_shingle_sets(batch["text"], config.shingle_words)
            shingles = pa.table(
                batch.drop_columns("text").take(offsets_to_row_indices(sets.offsets))
            )
            shingles = shingles.append_column(
                "shingle", [sets.elements.view(np.int64)]
            ).append_column("weight", [sets.weights])
            min_aggs = [(name, "min") for name in ("number", "kin", "size", "weight")]
            shingles = shingles.group_by("shingle", use_threads=False).aggregate(
                [("kin", "count"), ("kin", "max"), *min_aggs]
            )
            yield {
                name: shingles[name].combine_chunks() for name in shingles.column_names
            }

    nodes = materialize(nodes.withColumn("number", monotonically_increasing_id()))
    clusters = materialize_lookup(
        nodes.groupBy("class").agg(
            *exprs("-1 - min(number) AS kin", "count(*) AS size")
        )
    )
    nodes = materialize_lookup(nodes.join(clusters, "class").drop("class"))
    schema = """shingle bigint, kin_count bigint, kin_max bigint,
                number_min bigint, kin_min bigint, size_min bigint, weight_min double"""
    owner = """CASE WHEN sum(kin_count) = 1 THEN min(number_min)
                    WHEN sum(kin_count) = min(size_min) AND min(kin_min) = max(kin_max) THEN min(kin_min) END"""
    owner_weights = materialize_lookup(
        map_slices(
            texts.join(nodes, "node").select("number", "kin", "size", "text"),
            aggregate_shingles,
            schema,
        )
        .groupBy("shingle")
        .agg(*exprs(f"{owner} AS owner", "min(weight_min) AS weight"))
        .groupBy("owner")
        .agg(F.sum("weight").alias("weight"))
    )
    node_weights = nodes.join(
        owner_weights.toDF("number", "own"), "number", "left"
    ).join(owner_weights.toDF("kin", "common"), "kin", "left")
    return node_weights.selectExpr(
        "node", "coalesce(own, 0) + coalesce(common, 0) AS private"
    )


def _assign_cross_cluster_tiles(unresolved: DataFrame, config: LshConfig) -> DataFrame:
    """Hash-partition each neighborhood into groups, numbering those outside the largest cluster first. Pair each
    outside group with itself and every later group, one tile per pair."""
    group_counts = unresolved.groupBy("centre").agg(
        _tile_count(config, "outside").alias("outer_groups"),
        _tile_count(config, "NOT outside").alias("inner_groups"),
    )
    group_sql = "if(outside, pmod(xxhash64(node), outer_groups), outer_groups + pmod(xxhash64(node), inner_groups))"
    paired_groups_sql = "sequence(0, outer_groups + if(outside, inner_groups, 0) - 1)"
    tiles_sql = f"transform({paired_groups_sql}, other -> struct(least(own, other), greatest(own, other)))"
    grouped = unresolved.join(
        materialize_lookup(group_counts.where("outer_groups > 0")), "centre"
    ).withColumn("own", expr(group_sql))
    return grouped.selectExpr("node", "centre", f"{tiles_sql} AS tiles")


def _merge_clusters(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update the connected components with additional edges."""
    endpoints = edges.join(components.toDF("a", "of_a"), "a", "left").join(
        components.toDF("b", "of_b"), "b", "left"
    )
    merged = materialize_lookup(
        connected_components(
            endpoints.selectExpr("coalesce(of_a, a) AS a", "coalesce(of_b, b) AS b")
        )
    )
    existing_nodes = components.join(
        merged.toDF("component", "merged"), "component", "left"
    )
    new_nodes = merged.join(components, "node", "left_anti")
    return materialize(
        existing_nodes.selectExpr(
            "node", "coalesce(merged, component) AS component"
        ).union(new_nodes)
    )
