import hashlib
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from casewatch.llm import exact_duplicates, queries, statements
from casewatch.llm.exact_duplicates import find_duplicate_groups, drop_exact_duplicates
from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support.datasets import (
    assert_same_rows,
    only,
    collect_dicts,
    collect_sorted_tuples,
)

CASE_VARIANT_ROWS = [
    (20, "ÄBC"),
    (21, "äbc"),
    (22, "Äbc"),
    (23, "abc"),
    (24, "ABC"),
    (25, "abc "),
    (26, "\u212a"),
    (27, "k"),
]


def run_reference_sql(rows: list[dict]) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register("documents", pa.Table.from_pylist(rows))
        return pa.table(connection.sql(statements.EXACT_DUPLICATES_SQL)).to_pylist()


def weak_digest(content):
    return (length(content) % 2).cast("string")


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        collect_dicts(queries.exact_duplicate_groups(spark, corpus.folder)),
        run_reference_sql(corpus["documents"]),
    )


def test_ignores_only_ascii_case_and_keeps_highest_id(spark):
    rows = collect_sorted_tuples(
        find_duplicate_groups(documents(spark, CASE_VARIANT_ROWS))
    )
    assert [keep_id for _, keep_id, *_ in rows] == [22, 21, 22, 24, 24, 25, 26, 27]
    assert rows[0] == (20, 22, 2, False, hashlib.sha256("Äbc".encode()).hexdigest())


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, weak_digest])
def test_groups_edge_cases_by_content_despite_hash_collisions(spark, digest):
    docs = documents(spark, EDGE_CASE_ROWS + CASE_VARIANT_ROWS)
    columns = ("doc_id", "keep_id", "group_size", "kept")
    groups = collect_dicts(
        find_duplicate_groups(with_clashing_columns(docs), salts=2, digest=digest)
    )
    assert_same_rows(
        only(groups, *columns), only(run_reference_sql(collect_dicts(docs)), *columns)
    )


def test_hash_collision_does_not_mark_unique_text_as_duplicate(spark):
    groups = find_duplicate_groups(
        documents(spark, ["aa", "AA", "bb"]), digest=weak_digest
    )
    assert collect_sorted_tuples(groups.select("doc_id", "keep_id")) == [
        (0, 1),
        (1, 1),
        (2, 2),
    ]


def test_keeps_one_complete_row_per_text_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "BITMAP_WORDS", 1)
    docs = with_clashing_columns(
        documents(
            spark,
            EDGE_CASE_ROWS
            + CASE_VARIANT_ROWS
            + [(100 + n, f"text {n}") for n in range(300)],
        )
    )
    groups = defaultdict(list)
    for row in collect_dicts(docs):
        groups[(row["text"] or "").encode().lower()].append(row)
    expected = [
        max(rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"]))
        for rows in groups.values()
    ]
    assert_same_rows(collect_dicts(drop_exact_duplicates(docs, salts=2)), expected)


def test_skewed_duplicates_use_salted_partial_aggregation_in_jvm(spark, capsys):
    docs = spark.range(90_000, numPartitions=12).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    groups = (
        find_duplicate_groups(docs)
        .where("group_size > 1")
        .groupBy("keep_id", "group_size")
        .count()
    )
    assert collect_sorted_tuples(groups) == [(89_997, 30_000, 30_000)]
    drop_exact_duplicates(docs).explain()
    plan = capsys.readouterr().out
    assert "partial_max_by" in plan and "salt" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
