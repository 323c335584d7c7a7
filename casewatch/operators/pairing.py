"""Many-to-many joins that handle skewed keys by salting both sides.

Spark's built-in skew handling is based on a join's input size in bytes, so it misses small groups that expand
into billions of pairs. These joins count rows per key first and use a plain join if, as is usual, no key is skewed.
Otherwise each side of a skewed key is split into salt buckets (slices), and each pair of buckets (a tile) is
joined separately. The inputs are read more than once, so they should be scans of materialized tables.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from casewatch.functions import exprs
from casewatch.sources.scratch import materialize_lookup, materialize

# A key is skewed if either side has more rows than this.
CROWDED_ROWS = 2000

# Target rows per salt bucket, and the maximum bucket count, beyond which more would only add replication.
SLICE_ROWS = 500
MAX_SLICES = 1000

# Target rows per task. Spark sizes tasks by compressed bytes, which is a poor estimate of the memory needed
# to sort, join and aggregate the rows.
TASK_ROWS = 500_000

# Rows are first counted per block of this many report ids, which is much cheaper and usually rules out skew.
_REPORT_BLOCK_SIZE = 64


def tiled_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on `keys`, salting skewed keys. Duplicate rows get the same salt, so each side should be distinct."""
    return _skew_join(
        left,
        right,
        keys,
        _materialize_if_nonempty(
            _find_skewed_keys(_count_rows_by_key(left, right, keys))
        ),
    )


def generate_pairs_within_groups(
    rows: DataFrame, keys: list[str], item_col: str
) -> DataFrame:
    """Return all row pairs per group, with non-key columns suffixed `_a` (the lower `item_col`) and `_b`.

    The counts used to detect skew also filter out single-row groups before the self-join.
    """
    group_counts = materialize_lookup(rows.groupBy(*keys).count().where("count > 1"))
    members = rows.join(group_counts, keys, "left_semi")
    non_key_cols = [column for column in rows.columns if column not in keys]
    left, right = (
        members.selectExpr(
            *keys, *(f"{column} AS {column}_{side}" for column in non_key_cols)
        )
        for side in "ab"
    )
    skewed_keys = _find_skewed_keys(
        group_counts.selectExpr(*keys, "count AS left_rows", "count AS right_rows")
    )
    return _skew_join(left, right, keys, _materialize_if_nonempty(skewed_keys)).where(
        f"{item_col}_a < {item_col}_b"
    )


def pair_in_reports(
    reports: DataFrame,
    left: DataFrame,
    right: DataFrame,
    *,
    repeats: Literal["keep", "drop", "count"] = "keep",
) -> DataFrame:
    """Join `left`, `right` and `reports` on `report_id`, producing every left-right pair within each report.

    Rows without a matching report are dropped. `repeats` controls duplicate rows on each side: `keep` retains them,
    `drop` deduplicates them, and `count` returns each distinct pair once with its multiplicity in `pairs`.
    """
    keys = ["report_id"]
    max_block_rows, total_rows = _get_size_stats(left, right)
    num_partitions = estimate_num_partitions(reports.sparkSession, total_rows)

    def deduplicate(rows: DataFrame, count_col: str) -> DataFrame:
        return (
            rows.distinct()
            if repeats == "drop"
            else rows.groupBy(*rows.columns).agg(*exprs(f"count(*) AS {count_col}"))
        )

    def join_unskewed(
        reports: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        if repeats != "keep":
            # No report is skewed, so deduplication and the join can share a single shuffle by report.
            left = deduplicate(
                repartition_by_report(left, num_partitions), "left_repeats"
            )
            right = deduplicate(
                repartition_by_report(right, num_partitions), "right_repeats"
            )
        elif num_partitions:
            left = repartition_by_report(left, num_partitions)
            right = repartition_by_report(right, num_partitions)
        return (
            _hint_merge_join_if_large(left, total_rows)
            .join(reports, keys)
            .join(_hint_merge_join_if_large(right, total_rows), keys)
        )

    def join_skewed(reports: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
        if repeats != "keep":
            left = materialize(deduplicate(left, "left_repeats"))
            right = materialize(deduplicate(right, "right_repeats"))
        skewed_keys = _materialize_if_nonempty(
            _find_skewed_keys(_count_rows_by_key(left, right, keys))
        )
        return _skew_join(
            _hint_merge_join_if_large(left, total_rows).join(reports, keys),
            right,
            keys,
            skewed_keys,
            num_partitions,
        )

    skewed_reports = (
        _find_skewed_reports(left, right) if max_block_rows > CROWDED_ROWS else None
    )
    if skewed_reports is None:
        pairs = join_unskewed(reports, left, right)
    else:
        pairs = join_unskewed(
            reports,
            *(df.join(skewed_reports, keys, "left_anti") for df in (left, right)),
        ).unionByName(
            join_skewed(
                *(
                    df.join(skewed_reports, keys, "left_semi")
                    for df in (reports, left, right)
                )
            )
        )
    if repeats == "count":
        return pairs.selectExpr(
            "* EXCEPT (left_repeats, right_repeats)",
            "left_repeats * right_repeats AS pairs",
        )
    return pairs


def estimate_num_partitions(spark: SparkSession, rows: int) -> int | None:
    """Return a partition count that keeps tasks within `TASK_ROWS`, or None if the default parallelism suffices."""
    num_partitions = -(-rows // TASK_ROWS)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return None
    # Using fewer partitions than the other side of a join would trigger another shuffle.
    return max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_by_report(rows: DataFrame, num_partitions: int | None) -> DataFrame:
    """Repartition by `report_id`, using the partition count from `estimate_num_partitions`."""
    return (
        rows.repartition(num_partitions, "report_id")
        if num_partitions
        else rows.repartition("report_id")
    )


def repartition_if_large(rows: DataFrame) -> DataFrame:
    """Repartition a large input by report to bound task size in per-report aggregations and subsequent joins.

    Small inputs are not repartitioned. Neither are inputs in which a single report exceeds `TASK_ROWS`, because
    partial aggregation has to reduce that report before the shuffle.
    """
    row_count = rows.count()
    num_partitions = estimate_num_partitions(rows.sparkSession, row_count)
    return _hint_merge_join_if_large(
        (
            repartition_by_report(rows, num_partitions)
            if num_partitions and not _has_oversized_report(rows)
            else rows
        ),
        row_count,
    )


def _has_oversized_report(rows: DataFrame) -> bool:
    """Return whether any report has more than `TASK_ROWS` rows."""

    def find_oversized_groups(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).count().where(f"count > {TASK_ROWS}")

    oversized_blocks = find_oversized_groups(_select_report_blocks(rows), "block")
    if oversized_blocks.isEmpty():
        return False
    return not find_oversized_groups(
        _select_report_blocks(rows).join(
            materialize_lookup(oversized_blocks), "block", "left_semi"
        ),
        "report_id",
    ).isEmpty()


def _hint_merge_join_if_large(rows: DataFrame, size: int) -> DataFrame:
    """Add a sort-merge join hint if `size` exceeds `TASK_ROWS`.

    Ids and names compress so well that Spark would otherwise broadcast millions of rows to every task.
    A table that `materialize_lookup` measured as small is still broadcast.
    """
    return rows.hint("merge") if size > TASK_ROWS else rows


def _select_report_blocks(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("report_id", f"report_id DIV {_REPORT_BLOCK_SIZE} AS block")


def _get_size_stats(left: DataFrame, right: DataFrame) -> list[int]:
    """Return the maximum row count per report block on either side, and the total row count of both sides."""
    agg_exprs = ("max(greatest(left_rows, right_rows))", "sum(left_rows + right_rows)")
    return [
        stat or 0
        for stat in _count_rows_by_key(
            _select_report_blocks(left), _select_report_blocks(right), ["block"]
        )
        .selectExpr(*agg_exprs)
        .first()
    ]


def _find_skewed_reports(left: DataFrame, right: DataFrame) -> DataFrame | None:
    """Return the skewed reports, or None. Per-report counts are computed only within skewed blocks."""
    sides = _select_report_blocks(left), _select_report_blocks(right)
    skewed_blocks = materialize_lookup(
        _find_skewed_keys(_count_rows_by_key(*sides, ["block"]))
    )
    return _materialize_if_nonempty(
        _find_skewed_keys(
            _count_rows_by_key(
                *(side.join(skewed_blocks, "block", "left_semi") for side in sides),
                ["report_id"],
            )
        )
    )


def _count_rows_by_key(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    combined = left.selectExpr(*keys, "1 AS on_left").union(
        right.selectExpr(*keys, "0")
    )
    return combined.groupBy(*keys).agg(
        *exprs("sum(on_left) AS left_rows", "sum(1 - on_left) AS right_rows")
    )


def _find_skewed_keys(key_counts: DataFrame) -> DataFrame:
    """Return the skewed keys with the number of salt buckets for each side."""
    bucket_count_exprs = (
        f"int(least(ceil({side}_rows / {SLICE_ROWS}), {MAX_SLICES})) AS {side}_slices"
        for side in ("left", "right")
    )
    skewed_keys = key_counts.where(f"greatest(left_rows, right_rows) > {CROWDED_ROWS}")
    return skewed_keys.selectExpr(
        "* EXCEPT (left_rows, right_rows)", *bucket_count_exprs
    )


def _materialize_if_nonempty(skewed_keys: DataFrame) -> DataFrame | None:
    return None if skewed_keys.isEmpty() else materialize_lookup(skewed_keys)


def _skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    skewed_keys: DataFrame | None,
    num_partitions: int | None = None,
) -> DataFrame:
    if skewed_keys is None:
        return left.join(right, keys)

    salted_keys = [*keys, "left_slice", "right_slice"]
    shuffle_partitions = num_partitions or int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row to one salt bucket on its own side and replicate it across the other side's buckets."""
        salted = rows.join(skewed_keys, keys, "left").selectExpr(
            *rows.columns,
            f"int(pmod(xxhash64({', '.join(rows.columns)}), greatest({side}_slices, 1))) AS {side}_slice",
            f"explode(sequence(0, greatest({other_side}_slices, 1) - 1)) AS {other_side}_slice",
        )
        # The partitions are small in bytes, so without an explicit count AQE would coalesce them into one task.
        return salted.repartition(shuffle_partitions, *salted_keys)

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left").hint("merge"), salted_keys)
        .drop(*salted_keys[-2:])
    )
