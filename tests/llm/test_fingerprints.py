import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from casewatch.llm import fingerprints
from casewatch.llm.fingerprints import (
    build_lexicon,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_unchanged,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.datasets import collect_dicts, collect_sorted_tuples

TEXTS = [generate_text(seed, 150) for seed in range(200)]
DOCUMENT_FREQUENCIES = Counter(term for text in TEXTS for term in set(text.split()))
IDF_BAND_TERMS = {
    term
    for term, count in DOCUMENT_FREQUENCIES.items()
    if 1 <= math.log(len(TEXTS) / count) <= 5
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS), min_idf=1, max_idf=5)


def compute_fingerprints(spark, lexicon, texts):
    return [
        value
        for _, value in collect_sorted_tuples(
            fingerprint(documents(spark, texts), lexicon)[["doc_id", "fingerprint"]]
        )
    ]


def compute_similarity(spark, left, right):
    return (
        spark.range(1).select(fingerprint_similarity(lit(left), lit(right))).first()[0]
    )


def test_lexicon_matches_idf_band_terms(spark, lexicon):
    assert 0 < len(IDF_BAND_TERMS) < len(DOCUMENT_FREQUENCIES)
    assert collect_sorted_tuples(lexicon) == collect_sorted_tuples(
        documents(spark, sorted(IDF_BAND_TERMS)).select(xxhash64("text"))
    )


def test_fingerprints_match_iff_idf_band_terms_match(spark, lexicon):
    words = TEXTS[0].split()
    variants = [" ".join(words[:i] + words[i + 1 :]) for i in range(40)]
    variants += [
        TEXTS[0],
        ", ".join(reversed(words)).upper(),
        f"{TEXTS[0]} {TEXTS[0]} ba unheard",
        TEXTS[1],
    ]
    term_sets = [
        frozenset(re.findall(r"\w+", text.lower())) & IDF_BAND_TERMS
        for text in variants
    ]
    actual = compute_fingerprints(spark, lexicon, variants)
    assert (
        len(set(term_sets))
        == len(set(actual))
        == len(set(zip(term_sets, actual)))
        < len(variants) - 5
    )


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    words = TEXTS[0].split()
    replacements = TEXTS[1].split()
    actual = compute_fingerprints(
        spark,
        lexicon,
        [" ".join(words[n:] + replacements[:n]) for n in (0, 4, 50, 150)],
    )
    identical, near, partial, unrelated = (
        compute_similarity(spark, actual[0], other) for other in actual
    )
    assert 1 == identical > near > 0.6 > partial > unrelated and unrelated < 0.1


def test_empty_signatures_do_not_count_as_matches(spark):
    assert compute_similarity(spark, "A.1..2..", "B.1...3.") == 0.25


def test_broadcast_and_joined_lexicon_give_same_fingerprints_for_edge_cases(
    spark, lexicon, monkeypatch
):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (8, "unheard"), (9, "unseen")])
    )
    broadcast_rows = collect_dicts(
        fingerprint(docs.selectExpr("*", "1 AS fingerprint"), lexicon)
    )
    monkeypatch.setattr(fingerprints, "BROADCAST_TERMS", 0)
    joined_rows = collect_dicts(fingerprint(docs, lexicon))
    assert_rows_unchanged(broadcast_rows, docs)
    assert sorted(map(repr, broadcast_rows)) == sorted(map(repr, joined_rows))
    by_id = {row["doc_id"]: row["fingerprint"] for row in broadcast_rows}
    assert (
        by_id[1] == by_id[2] == by_id[3] != by_id[8] != by_id[9]
        and by_id[5] == by_id[6]
    )
    assert compute_similarity(spark, by_id[1], by_id[2]) == 1


def test_plan_avoids_shuffles_python_udfs_and_per_row_lexicon_copies(
    spark, corpus, lexicon, capsys
):
    fingerprint(corpus.frame(spark, "documents"), lexicon).explain()
    plan = capsys.readouterr().out
    assert "array_contains(Subquery" in plan
    assert not re.search("Exchange|Python|Arrow", plan)


def test_empty_input(spark):
    empty_lexicon = build_lexicon(documents(spark, []))
    assert fingerprint(documents(spark, []), empty_lexicon).isEmpty()
    assert (
        len(set(compute_fingerprints(spark, empty_lexicon, ["one", "One!", "two"])))
        == 2
    )
