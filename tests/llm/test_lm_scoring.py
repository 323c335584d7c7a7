import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from casewatch.llm import lm_scoring, queries
from casewatch.llm.lm_scoring import TrainingConfig, fit_language_model, score_texts
from casewatch.llm.log_bilinear import LogBilinear
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_unchanged,
    documents,
    with_clashing_columns,
)
from tests.support.datasets import collect_dicts, collect_sorted_tuples

SMALL_TRAINING_CONFIG = TrainingConfig(words=12, classes=4)


def tokens_of(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [
        lm_scoring.END
    ]


def assert_token_counts_match(rows, texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + len(counts) + 1
    for row, tokens in zip(rows, map(tokens_of, texts), strict=True):
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        )


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    return LogBilinear(rng.dirichlet(np.ones(6)), rng.normal(0, 0.5, (6 + 2 * 3, 4)))


def compute_energies(network, a, b):
    embeddings, (far_weights, near_weights) = (
        network.symbols[:, :-1].astype(float),
        network.positions,
    )
    return (
        embeddings @ (embeddings[a] @ far_weights + embeddings[b] @ near_weights)
        + network.symbols[:, -1]
    )


def test_probabilities_match_softmax_of_energies(network):
    for a, b in product(range(6), repeat=2):
        unnormalized = network.unigram * np.exp(compute_energies(network, a, b))
        actual = np.exp(
            network.log_probabilities(np.array([[a] * 6, [b] * 6, range(6)]))
        )
        assert actual == pytest.approx(unnormalized / unnormalized.sum(), rel=1e-4)


def test_gradient_matches_finite_differences_of_nce_objective(network):
    rng = np.random.default_rng(1)
    examples = rng.integers(6, size=(3, 8))
    noise = rng.integers(6, size=(2, 5))

    def objective(weights):
        total = 0.0
        for i, (a, b, c) in enumerate(examples.T):
            log_odds = compute_energies(
                LogBilinear(network.unigram, weights), a, b
            ) - math.log(5)
            total -= (
                np.logaddexp(0, -log_odds[c])
                + np.logaddexp(0, log_odds[noise[i // 4]]).sum()
            )
        return total

    deltas = 0.01 * np.eye(network.weights.size).reshape(-1, *network.weights.shape)
    numerical_gradient = [
        (objective(network.weights + delta) - objective(network.weights - delta)) / 0.02
        for delta in deltas
    ]
    assert network.gradient(examples, noise).ravel() == pytest.approx(
        numerical_gradient, abs=0.01
    )


def test_model_learns_word_order(spark):
    cycle = "one two three four five six".split() * 20
    texts = [" ".join(cycle[start % 6 : 40 + start % 50]) for start in range(3000)]
    model = fit_language_model(documents(spark, texts), SMALL_TRAINING_CONFIG)
    test_df = documents(
        spark, [" ".join(cycle), " ".join(random.Random(1).sample(cycle, len(cycle)))]
    )
    ordered, shuffled = collect_sorted_tuples(
        score_texts(test_df, model).select("doc_id", "base_score", "score")
    )
    assert ordered[1] == pytest.approx(shuffled[1])
    assert shuffled[2] < ordered[1] < 3 * ordered[2]


def test_edge_case_scores_match_reference_for_frequent_and_rare_tokens(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "FREQUENT_ONE_IN", 100)
    model = fit_language_model(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), SMALL_TRAINING_CONFIG
    )
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (8, "ba UNSEEN " + "x" * 5000)])
    )
    docs = docs.selectExpr("*", "text AS original")
    rows = collect_dicts(score_texts(docs.selectExpr("*", "'old' AS score"), model))
    assert_rows_unchanged(rows, docs.drop("text"))
    assert_token_counts_match(
        rows,
        [row["original"] for row in rows],
        [text for _, text, *_ in EDGE_CASE_ROWS],
    )

    counts = dict(collect_sorted_tuples(model.counts))
    masses = np.bincount(
        model.vocabulary.look_up(pa.array(list(counts)))[1],
        np.array(list(counts.values())) + 1,
    )
    assert (model.masses - masses).tolist() == [0] * SMALL_TRAINING_CONFIG.words + [
        1
    ] * SMALL_TRAINING_CONFIG.classes
    for row in rows:
        tokens = tokens_of(row["original"])
        symbols = np.concatenate(
            [[0, 0], model.vocabulary.look_up(pa.array(tokens))[1]]
        )
        symbol_probs = np.exp(
            model.network.log_probabilities(
                np.stack([symbols[:-2], symbols[1:-1], symbols[2:]])
            )
        )
        emission_probs = (
            np.array([counts.get(token, 0) + 1 for token in tokens])
            / model.masses[symbols[2:]]
        )
        assert row["score"] == pytest.approx(
            np.log10(symbol_probs * emission_probs).sum(), rel=1e-5
        )


def test_model_beats_unigram_baseline_on_held_out_texts(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in corpus["documents"]}
    training = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    rows = collect_dicts(queries.text_probabilities(spark, corpus.folder))
    assert sorted((row["doc_id"], row["held_out"]) for row in rows) == sorted(
        (n, n not in training) for n in texts
    )
    assert {row["train_tokens"] for row in rows} == {
        sum(len(tokens_of(text)) for text in training.values())
    }
    assert_token_counts_match(
        rows, [texts[row["doc_id"]] for row in rows], training.values()
    )
    gains = [
        (row["score"] - row["base_score"]) / row["n_tokens"]
        for row in rows
        if row["held_out"]
    ]
    assert np.mean(gains) > 0.15 and np.mean(np.array(gains) > 0) > 0.95


def test_empty_input(spark):
    model = fit_language_model(documents(spark, []), SMALL_TRAINING_CONFIG)
    assert score_texts(documents(spark, []), model).isEmpty()
    (row,) = collect_dicts(
        score_texts(documents(spark, ["new words"]).select("text"), model)
    )
    assert (row["n_known"], row["base_score"]) == (0, 0) and row[
        "score"
    ] == pytest.approx(3 * math.log10(0.2), abs=0.2)
