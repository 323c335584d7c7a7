"""Exact deduplication with skew-safe salted aggregation, using only built-in DataFrame functions.

Duplicates are aggregated in three stages: within each input partition, per digest and salt, then across salts. Every
stage also groups by the full content, so digest collisions cannot merge different texts. For any one text, a task
receives at most one row per input partition with its salt, and the final stage at most one row per salt.

Texts are duplicates if they are identical after ASCII lower-casing; null text is treated as empty. The row with
the largest `doc_id` in each group is kept, with null ids sorting lowest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    lower,
    max_by,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from casewatch.functions import exprs
from casewatch.llm.corpus import lowercase_ascii, row_digest, row_struct, sanitize_text
from casewatch.sources.scratch import materialize_lookup, materialize

NUM_SALTS = 64

# Maximum number of 64-bit words in the duplicate-candidate bitmap, which bounds its broadcast size.
BITMAP_WORDS = 1 << 20

DigestFn = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_duplicate_groups(
    docs: DataFrame, salts: int = NUM_SALTS, digest: DigestFn = sha256
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `digest` for every row of `docs`.

    Other columns are ignored. Identical rows each count towards `group_size` and get the same result, so every
    copy of the retained row is marked `kept`; `drop_exact_duplicates` keeps only one of them.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "slot", _slot()
    )
    digests = materialize(
        _with_content_digest(texts, digest).select("doc_id", "slot", "digest")
    )
    candidates = _with_content_digest(
        _flag_duplicate_candidates(texts, digests).where("may_repeat"), digest
    )
    groups = _aggregate_with_salt(
        candidates.withColumns({"keep_id": col("doc_id"), "group_size": lit(1)}),
        exprs(
            "max(keep_id) AS keep_id",
            "sum(group_size) AS group_size",
            "max(slot) AS slot",
        ),
        salts,
    )

    # Rows that share a slot have already been compared by full content, so slot and digest suffice as the join key.
    # Content is only needed again where that comparison found a digest collision.
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups = materialize_lookup(
        groups.withColumn("content", when(has_collision, col("content")).otherwise(""))
    )
    collisions = (
        groups.where("content != ''")
        .select("digest", lit(True).alias("collides"))
        .distinct()
    )
    if collisions.isEmpty():
        members = digests.withColumn("content", lit(""))
    else:
        members = _with_content_digest(texts, digest).join(
            materialize_lookup(collisions), "digest", "left"
        )
        members = members.withColumn("content", expr("if(collides, content, '')"))

    return members.join(groups, ["slot", "digest", "content"], "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id, doc_id) <=> doc_id AS kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: DigestFn = sha256
) -> DataFrame:
    """Keep one row of `docs` per distinct text, with all columns unchanged. A row hash breaks ties on `doc_id`."""
    rows = docs.select(row_struct(), sanitize_text().alias("text")).withColumn(
        "slot", _slot()
    )
    flagged = _flag_duplicate_candidates(rows, rows)
    row_to_keep = max_by("row", struct("row.doc_id", row_digest(col("row")))).alias(
        "row"
    )
    deduplicated = _aggregate_with_salt(
        _with_content_digest(flagged.where("may_repeat"), digest), [row_to_keep], salts
    )
    return (
        flagged.where("NOT may_repeat")
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _aggregate_with_salt(
    rows: DataFrame, aggregates: list[Column], salts: int
) -> DataFrame:
    """Aggregate by content. Salting by partition lets Spark's partial aggregation remove all local duplicates."""
    salted = rows.withColumn("salt", spark_partition_id() % salts)
    partial_aggregates = salted.groupBy("digest", "salt", "content").agg(*aggregates)
    return (
        partial_aggregates.repartition("digest")
        .groupBy("digest", "content")
        .agg(*aggregates)
    )


def _with_content_digest(texts: DataFrame, digest: DigestFn) -> DataFrame:
    return texts.withColumn("content", lowercase_ascii(col("text"))).withColumn(
        "digest", digest(col("content"))
    )


def _slot() -> Column:
    """Return the text's bitmap index. Duplicates share it because they remain equal under Unicode lower-casing."""
    return pmod(xxhash64(lower("text")), lit(64 * BITMAP_WORDS))


def _flag_duplicate_candidates(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Add `may_repeat`. A text with a unique slot has no duplicates, so its content is never shuffled.

    The bitmap has a fixed size. False positives increase as it fills up, but there are no false negatives.
    """
    bitmap = materialize(
        slots.groupBy("slot")
        .count()
        .where("count > 1")
        .groupBy(expr("slot DIV 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
    )
    joined = rows.join(broadcast(bitmap), expr("slot DIV 64 = word"), "left")
    return joined.withColumn(
        "may_repeat", expr("getbit(coalesce(bits, 0), int(slot % 64)) = 1")
    )
