"""Number rows without sorting an entire table or group in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewatch.functions import exprs

# Each block of the sort key holds at most 2**BLOCK_BITS rows per group.
BLOCK_BITS = 16

# Number of independent buckets (the `lane` column) used to allocate surrogate keys.
NUM_BUCKETS = 1 << 14


def with_running_totals(
    df: DataFrame, group_col: str, order_col: str, totals: dict[str, str]
) -> DataFrame:
    """Add a column per entry in `totals` that sums its expression over the group's rows with a lower `order_col`.

    `order_col` must be a bigint that is unique within its group; `{"pos": "1"}` numbers the rows from 0. If its
    values span multiple blocks, sums are computed per block and the block offsets are computed recursively. `df`
    is read several times, so it should be materialized.
    """
    min_key, max_key = df.selectExpr(f"min({order_col})", f"max({order_col})").first()
    return _compute_running_totals(
        df, group_col, order_col, totals, min_key or 0, max_key or 0
    )


def _compute_running_totals(
    df: DataFrame,
    group_col: str,
    order_col: str,
    totals: dict[str, str],
    min_key: int,
    max_key: int,
) -> DataFrame:
    if max_key - min_key < 1 << BLOCK_BITS:
        return df.selectExpr(
            "*",
            *(
                f"{_exclusive_prefix_sum(expr, group_col, order_col)} AS {name}"
                for name, expr in totals.items()
            ),
        )

    block_col = f"{order_col}_block"
    with_block = df.selectExpr(
        "*", f"shiftright({order_col}, {BLOCK_BITS}) AS {block_col}"
    )
    block_sums = with_block.groupBy(group_col, block_col).agg(
        *exprs(*(f"sum({expr}) AS {name}_size" for name, expr in totals.items()))
    )
    block_totals = {f"{name}_offset": f"{name}_size" for name in totals}
    offsets = _compute_running_totals(
        block_sums,
        group_col,
        block_col,
        block_totals,
        min_key >> BLOCK_BITS,
        max_key >> BLOCK_BITS,
    )
    return with_block.join(offsets, [group_col, block_col]).selectExpr(
        *df.columns,
        *(
            f"{name}_offset + {_exclusive_prefix_sum(expr, f'{group_col}, {block_col}', order_col)} AS {name}"
            for name, expr in totals.items()
        ),
    )


def reserve_slots(
    df: DataFrame,
    unique_key: str,
    slot_counts: dict[str, str],
    spread_by: str | None = None,
) -> DataFrame:
    """Assign each row a bucket (`lane`) and, per entry in `slot_counts`, the start of a slot range of that size.

    `unique_key` lists the columns that together identify a row. Allocation is deterministic in their values, so a
    retried task assigns the same slots. `surrogate_key` converts a slot to a key.
    """
    bucket_expr = (
        f"pmod({spread_by or f'xxhash64({unique_key})'}, {NUM_BUCKETS}) AS lane"
    )
    slot_exprs = (
        f"{_exclusive_prefix_sum(count_expr, 'lane', unique_key)} AS {name}"
        for name, count_expr in slot_counts.items()
    )
    return df.selectExpr("*", bucket_expr).selectExpr("*", *slot_exprs)


def surrogate_key(slot_expr: str, last_key: int) -> str:
    """Return SQL for a key above `last_key`, unique per slot and bucket. Keys grow with the slot and may have gaps."""
    return f"({last_key + 1}L + ({slot_expr}) * {NUM_BUCKETS} + lane)"


def _exclusive_prefix_sum(expr: str, partition_by: str, order_by: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return f"(sum({expr}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame}) - ({expr}))"
