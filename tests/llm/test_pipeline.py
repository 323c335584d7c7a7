"""End-to-end tests that run the corpus pipeline stages in order. The toxic texts are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from casewatch.llm.corpus import read_table, get_tokenizer_path
from casewatch.llm.queries import WORD_TOKENIZER
from casewatch.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_text,
    write_corpus,
)
from tests.support.datasets import collect_dicts

CLEAN_ROWS = [
    (n, generate_text(n, 120), "en", f"source {n % 3}") for n in range(100, 200)
]
TOXIC_ROWS = [
    (
        n,
        f"{generate_text(n, 30)} idiot {generate_text(-n, 9)} moron {generate_text(2 * n, 5)}",
        "en",
        "web",
    )
    for n in range(200, 220)
]
SEEDED_DEFECT_ROWS = [
    (300, f"{generate_text(300, 50)} 1d10t ba m o r o n", "en", "web"),
    (301, CLEAN_ROWS[0][1].upper(), "en", "web"),
    (302, apply_random_edits(CLEAN_ROWS[1][1], 1, 1), "en", "web"),
]
LABELS = [(row[0], 1, int(row in TOXIC_ROWS)) for row in CLEAN_ROWS + TOXIC_ROWS]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_ROWS + TOXIC_ROWS + SEEDED_DEFECT_ROWS + EDGE_CASE_ROWS,
        LABELS,
    )
    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [collect_dicts(df) for df in stage_dfs]


def test_each_filter_removes_only_expected_rows(outputs):
    id_counts = [Counter(row["doc_id"] for row in rows) for rows in outputs]
    assert id_counts[0] - id_counts[1] == Counter([*range(200, 220), 300])
    assert id_counts[1] - id_counts[2] == Counter([1, 5, 5, None, 100])
    assert id_counts[2] - id_counts[3] == Counter([3, 302])


def test_mixing_increases_word_count_by_50_percent(outputs):
    before, after = (
        sum(len(row["text"].encode().split()) for row in rows) for rows in outputs[3:5]
    )
    assert after == pytest.approx(1.5 * before, abs=2)
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[4])


def test_tokenizes_every_row_after_mixing(outputs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = [
        (row["doc_id"], *tokenizer.encode(row["text"], add_special_tokens=False).ids)
        for row in outputs[4]
    ]
    assert Counter((row["doc_id"], *row["token_ids"]) for row in outputs[5]) == Counter(
        expected
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
