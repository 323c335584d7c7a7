"""Split a table into increments of roughly equal size, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewatch.sources.scratch import new_scratch_path

NUM_INCREMENTS = 3


def increment_number(
    rows: DataFrame, arrival_col: str, instalments: int = NUM_INCREMENTS
) -> str:
    """Build a SQL expression for a row's 0-based increment from an integer or timestamp column. Ties stay together."""
    order_expr = (
        f"unix_micros({arrival_col})"
        if dict(rows.dtypes)[arrival_col] == "timestamp"
        else arrival_col
    )
    quantiles = ", ".join(f"{i / instalments}D" for i in range(1, instalments + 1))
    upper_bounds = (
        rows.selectExpr(f"percentile_approx({order_expr}, array({quantiles}))").first()[
            0
        ]
        or []
    )
    return f"({' + '.join(f'IF({order_expr} > {bound}L, 1, 0)' for bound in upper_bounds[:-1]) or 0})"


def stored_by_instalment(rows: DataFrame) -> DataFrame:
    """Materialize the rows partitioned by `instalment`, so that filters on it benefit from partition pruning."""
    path = new_scratch_path(rows.sparkSession, "instalments")
    rows.write.partitionBy("instalment").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
