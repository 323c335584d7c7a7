"""Top-N queries. Spark applies the limit within each task before the shuffle, so groups can be of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, limit: int
) -> DataFrame:
    """Return the top `limit` rows per group in the given SQL order, with a 1-based `rank`."""
    return df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS rank",
    ).where(f"rank <= {limit:d}")


def top_n_overall(df: DataFrame, order_by: list[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `rank`. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )
