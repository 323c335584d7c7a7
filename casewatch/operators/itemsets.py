"""Level-wise (Apriori) mining of frequent itemsets up to a maximum size (Agrawal and Srikant, 1994).

Spark's FP-growth has no limit on itemset size, so a few duplicates of one large basket would make it enumerate
every subset of that basket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, product

from casewatch.sources.scratch import materialize_lookup, materialize

# Candidate generation for a basket is split across tasks, with one slice per this many items.
SLICE_ITEMS = 32


def find_frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Find the itemsets of 2 to `max_size` items that occur in at least `min_count` baskets.

    `basket_items` has distinct rows of `basket` and `item`. Returns sorted `items`, their `count`, and the product of
    the individual item counts as `count_product`. Only frequent items are collected per basket, and there are
    at most rows / `min_count` of them. Identical baskets are processed once, and only frequent itemsets are extended.
    Each level is materialized, and a large basket's itemsets are repartitioned across tasks before being extended.
    """
    frequent_items = materialize_lookup(
        basket_items.groupBy("item").count().where(f"count >= {min_count:d}")
    )
    baskets = materialize(
        basket_items.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(expr("sort_array(collect_list(item)) AS content"))
        .where("size(content) > 1")
        .groupBy("content")
        .agg(expr("min(basket) AS basket"), expr("count(*) AS copies"))
        .selectExpr("*", f"int(ceil(size(content) / {SLICE_ITEMS})) AS slices")
    )
    prefixes = baskets.selectExpr(
        "basket", "slices", "posexplode(content) AS (pos, item_1)"
    )
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # The slices are small in bytes, so without an explicit partition count Spark would coalesce them into one task.
    basket_slices = baskets.selectExpr(
        "*", "explode(sequence(0, slices - 1)) AS slice"
    ).drop("slices")
    basket_slices = basket_slices.repartition(num_partitions, "basket", "slice").hint(
        "shuffle_hash"
    )
    levels = []
    for size in range(2, max_size + 1):
        item_cols = [f"item_{i}" for i in range(1, size + 1)]
        candidates = (
            prefixes.selectExpr(
                "*",
                f"int(pmod(xxhash64({', '.join(item_cols[:-1])}), slices)) AS slice",
            )
            .repartition(num_partitions, "basket", "slice")
            .join(basket_slices, ["basket", "slice"])
            .where("pos + 1 < size(content)")
            .selectExpr(
                "* EXCEPT (pos)", "explode(sequence(pos + 1, size(content) - 1)) AS pos"
            )
            .selectExpr("* EXCEPT (content, slice)", f"content[pos] AS {item_cols[-1]}")
        )
        if levels:
            # Prune candidates: an itemset can only be frequent if its last two items are a frequent pair.
            candidates = candidates.join(
                levels[0].toDF(*item_cols[-2:], "count"), item_cols[-2:], "left_semi"
            )
        level = (
            candidates.groupBy(*item_cols)
            .agg(expr("sum(copies) AS count"))
            .where(f"count >= {min_count:d}")
        )
        levels.append(materialize_lookup(level))
        if size < max_size:
            prefixes = materialize(
                candidates.join(levels[-1], item_cols, "left_semi").drop("copies")
            )

    itemsets = (
        level.selectExpr(f"array({', '.join(level.columns[:-1])}) AS items", "count")
        for level in levels
    )
    return (
        reduce(DataFrame.union, itemsets)
        .selectExpr("*", "explode(items) AS item")
        .join(frequent_items.withColumnRenamed("count", "item_count"), "item")
        .groupBy("items", "count")
        .agg(product("item_count").alias("count_product"))
    )
