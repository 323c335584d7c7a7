"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from casewatch.llm import deobfuscation, queries
from casewatch.llm.deobfuscation import (
    CharacterModel,
    extract_ngrams,
    deobfuscate_texts,
)
from casewatch.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_unchanged,
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support.datasets import collect_dicts, collect_sorted_tuples

INSULTS = ["idiot", "stupid", "loser", "moron"]


def make_labelled_text(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 40).split() + ["good", "all", "see"]
    words += rng.sample(INSULTS, 2) if doc_id % 5 == 0 else []
    return " ".join(rng.sample(words, len(words)))


TEXTS = [make_labelled_text(doc_id) for doc_id in range(300)]
LABELS = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(300)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def characters():
    return CharacterModel(
        np.bincount(extract_ngrams(pa.array(TEXTS)), minlength=32**deobfuscation.ORDER)
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1, 1), (1, 1, None), (5, 1, 1), (12345, 1, 1)]
    return fit_toxicity(
        documents(spark, [*TEXTS, None, "", (5, TEXTS[5])]),
        make_labels_df(spark, LABELS + edge_case_labels),
    )


@pytest.mark.parametrize(
    "written, meant",
    [
        ("ba 1d10t de", "ba idiot de"),
        ("ba L0$3R de", "ba loser de"),
        ("ba s t u p i d de", "ba stupid de"),
        ("m.o.r.o.n", "moron"),
        ("ba stu-pid de", "ba stupid de"),
        ("ba stuuuuupiiid de", "ba stupid de"),
        ("ba m 0 r 0 n de", "ba moron de"),
        ("ba 1053r de", "ba loser de"),
        ("ba l 0 5 3 r de", "ba loser de"),
        ("ba 1.0.5.3.r de", "ba loser de"),
        ("ba i. d. i. o. t de", "ba idiot de"),
        ("ba i - d - i - o - t de", "ba idiot de"),
        ("ba i * d * i * o * t de", "ba idiot de"),
        ("ba id iot de", "ba idiot de"),
        ("ba stu -- pid de", "ba stupid de"),
        ("ba st*p*d de", "ba stupid de"),
        ("see 2024 all -- good.  see", "see 2024 all -- good.  see"),
        ("goooood", "good"),
        ("see all good, 2024", "see all good, 2024"),
        ("", ""),
        ("ゾルネ \U0001f600", "ゾルネ \U0001f600"),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(characters, written, meant):
    assert characters.restore(pa.array(["1", written, "$$ a"]))[1].as_py() == meant


def test_decoding_finds_highest_scoring_candidate(characters):
    def score(candidate, observed):
        channel_probs = [
            (
                deobfuscation.SPECIAL_CHAR_RATE
                if candidate_char == observed_char
                else deobfuscation.LOOK_ALIKE_RATE / len(letters)
            )
            for candidate_char, observed_char in zip(candidate, observed)
            if (letters := deobfuscation.HOMOGLYPHS.get(observed_char))
        ]
        return (
            characters.log_chances[extract_ngrams(pa.array([candidate]))].sum()
            + np.log(channel_probs).sum()
        )

    rng = random.Random(3)
    texts = [
        "".join(rng.choice("bdlmst") + rng.choice("013457") for _ in range(4))
        for _ in range(30)
    ]
    for observed, restored in zip(
        texts, characters.restore(pa.array(texts)).to_pylist()
    ):
        candidates = itertools.product(
            *(char + deobfuscation.HOMOGLYPHS.get(char, "") for char in observed)
        )
        best_score = max(
            score("".join(candidate), observed) for candidate in candidates
        )
        assert score(restored, observed) == pytest.approx(best_score, abs=1e-3)


def test_character_model_probabilities_sum_to_one(characters):
    assert np.exp(characters.log_chances).reshape(-1, 32).sum(axis=1) == pytest.approx(
        1, abs=1e-4
    )


def test_detects_obfuscated_insults_anywhere_in_text(model):
    toxic = [
        "ba 1d10t de l 0 s e r go",
        "STUUUUPID m.o.r.o.n",
        f"{LONG_TEXT} idiot loser",
    ]
    assert (model.scores(pa.array(toxic)) >= THRESHOLD).all()
    assert (
        model.scores(
            pa.array(["", generate_text(1000, 50), LONG_TEXT, "b a 1 2 3 !!!"])
        )
        < 0.1
    ).all()


def test_detects_insults_with_long_runs_of_homoglyphs_or_separators(model):
    toxic = [
        "ba 1053r de i. d. i. o. t go",
        "ba l 0 5 3 r de id iot go",
        "ba i - d - i - o - t de 57up1d go",
    ]
    assert (model.scores(pa.array(toxic)) >= THRESHOLD).all()


def test_edge_case_scores_are_independent_of_batch(spark, model):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (8, "stupid idiot")])
    )
    scored = collect_dicts(
        score_toxicity(docs.selectExpr("*", "'old' AS score"), model)
    )
    assert_rows_unchanged(scored, docs)
    assert all(
        row["score"] == model.scores(pa.array([row["text"] or ""]))[0] for row in scored
    )
    docs_with_score = docs.selectExpr("*", "1 AS score")
    assert_rows_unchanged(
        collect_dicts(drop_toxic(docs_with_score, model)),
        docs_with_score.where("NOT doc_id <=> 8"),
    )
    assert_rows_unchanged(
        collect_dicts(deobfuscate_texts(docs, model.characters)), docs
    )


def test_held_out_accuracy(spark, corpus):
    labels = {row["doc_id"]: row["toxic"] for row in corpus["labels"]}
    rows = collect_dicts(queries.toxicity_scores(spark, corpus.folder))
    assert len(rows) == len(corpus["documents"])
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    test_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] for row in test_rows if labels[row["doc_id"]]]) >= 0.8
    )
    assert (
        np.mean([row["predicted"] for row in test_rows if not labels[row["doc_id"]]])
        <= 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [
        label for label in LABELS if zlib.crc32(str(label[0]).encode()) % 3 == 1
    ]
    scores = queries.toxicity_scores(
        spark, write_corpus(spark, tmp_path, TEXTS, held_out)
    )
    assert collect_sorted_tuples(scores.select("score", "predicted").distinct()) == [
        (0.5, 0)
    ]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert score_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, []))).isEmpty()
