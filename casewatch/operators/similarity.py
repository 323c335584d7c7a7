"""Similarity joins for sets and names that avoid an all-pairs comparison.

Each search derives blocking keys that similar items are guaranteed or very likely to share, generates candidate
pairs with an equi-join on those keys, and verifies the candidates exactly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casewatch.operators.pairing import tiled_join, generate_pairs_within_groups
from casewatch.sources.scratch import materialize
from casewatch.sources.tables import ensure_min_partitions

# A sketch holds a set's SKETCH_SIZE smallest hashes under one of NUM_SKETCHES hash functions. The worst-case pair
# (8 shared items out of 10) matches on a given sketch with probability 2/15, and on none with probability 0.3%.
SKETCH_SIZE = 6
NUM_SKETCHES = 40

# Names are split into this many segments. Two edits can affect at most two of them.
NUM_NAME_SEGMENTS = 5
MAX_EDIT_DISTANCE = 2


def digest(*columns: str) -> str:
    """Build a SQL expression for a compact hash key that matches exactly when all the columns match."""
    fields = ", ".join(
        f"{column} AS part_{index}" for index, column in enumerate(columns)
    )
    return f"unhex(sha2(to_json(struct({fields})), 256))"


def find_similar_sets(sets_df: DataFrame, min_jaccard: float) -> DataFrame:
    """Find nearly all pairs of sets whose exact `jaccard` similarity is at least `min_jaccard`.

    `sets_df` is a materialized table of `set_id` and distinct `items`. Returns both sets' columns, suffixed `_a` and
    `_b`. Sets are only compared if they share an entire bottom-k sketch, which requires `SKETCH_SIZE` common items.
    """
    bottom_k_expr = f"slice(sort_array(transform(hashes, item -> xxhash64(item, turn))), 1, {SKETCH_SIZE})"
    sketches_df = materialize(
        ensure_min_partitions(sets_df, "set_id")
        .selectExpr("set_id", "transform(items, item -> xxhash64(item)) AS hashes")
        .selectExpr(
            "set_id",
            f"explode(transform(sequence(1, {NUM_SKETCHES}), turn -> xxhash64({bottom_k_expr}))) AS sketch",
        )
    )
    return with_jaccard(
        generate_pairs_within_groups(sketches_df, ["sketch"], "set_id"), sets_df
    ).where(f"jaccard >= {min_jaccard}D")


def fuzzy_match_names(names_df: DataFrame, known_names_df: DataFrame) -> DataFrame:
    """Find all pairs of a `name` and a `known` name with an edit `distance` of at most two, for names of any length.

    Each known name is indexed once per pair of segments, keyed by the text left after removing them. Each input name
    probes every segment pair for every possible length change of those two segments. All names have the same
    number of keys, and each key covers three fifths of the name.
    """
    segment_pairs = list(combinations(range(NUM_NAME_SEGMENTS), MAX_EDIT_DISTANCE))
    length_deltas = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    valid_delta_pairs = [
        (first, second)
        for first in length_deltas
        for second in length_deltas
        if abs(first) + abs(second) <= MAX_EDIT_DISTANCE
    ]

    def build_blocking_keys(
        df: DataFrame, column: str, delta_pairs: list[tuple[int, int]]
    ) -> DataFrame:
        def segment_start(segment: str) -> str:
            return f"CAST(({segment}) * size DIV {NUM_NAME_SEGMENTS} AS int)"

        edit_patterns = ", ".join(
            f"struct({i}, {j}, {delta_i}, {delta_j})"
            for i, j in segment_pairs
            for delta_i, delta_j in delta_pairs
        )
        prefix = f"left({column}, {segment_start('i')})"
        middle = f"substr({column}, {segment_start('i + 1')} + grown_i + 1, {segment_start('j')} - {segment_start('i + 1')})"
        suffix = f"right({column}, size - {segment_start('j + 1')})"
        return (
            df.selectExpr(
                column, f"inline(array({edit_patterns})) AS (i, j, grown_i, grown_j)"
            )
            .selectExpr("*", f"length({column}) - grown_i - grown_j AS size")
            .where("size >= 0")
            .selectExpr(
                column, f"xxhash64(size, i, j, {prefix}, {middle}, {suffix}) AS rest"
            )
        )

    return (
        tiled_join(
            build_blocking_keys(names_df, "name", valid_delta_pairs),
            build_blocking_keys(known_names_df, "known", [(0, 0)]),
            ["rest"],
        )
        .selectExpr(
            "name",
            "known",
            f"levenshtein(name, known, {MAX_EDIT_DISTANCE}) AS distance",
        )
        .where("distance >= 0")
        .distinct()
    )


def with_jaccard(candidates_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Deduplicate the (`set_id_a`, `set_id_b`) pairs and add `jaccard` and both sets' columns, suffixed `_a` and `_b`."""
    pairs_df = candidates_df.select("set_id_a", "set_id_b").distinct()
    for side in "ab":
        pairs_df = pairs_df.join(
            sets_df.toDF(*(f"{column}_{side}" for column in sets_df.columns)),
            f"set_id_{side}",
        )
    intersection_size = "size(array_intersect(items_a, items_b))"
    return pairs_df.withColumn(
        "jaccard",
        expr(
            f"{intersection_size} / (size(items_a) + size(items_b) - {intersection_size})"
        ),
    )
