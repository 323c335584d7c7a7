"""Tests for models against held-out labels, reference implementations and synthetic data with known structure."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from casewatch.operators import shrinkage
from tests.support.feed_model import group_by

CASE_COUNTS = """
    SELECT DISTINCT generic_name, reaction_term, count(*) OVER (PARTITION BY generic_name, reaction_term) AS n,
           count(DISTINCT report_id) OVER (PARTITION BY generic_name) AS case_count,
           case_count * count(DISTINCT report_id) OVER (PARTITION BY reaction_term)
               / count(DISTINCT report_id) OVER () AS expected
    FROM (SELECT DISTINCT report_id, generic_name, reaction_term
          FROM reports JOIN drugs USING (report_id) JOIN reactions USING (report_id)
          WHERE drug_role = '1' AND generic_name IS NOT NULL AND reaction_term IS NOT NULL)"""
IS_SCORED = "(serious IS NOT NULL AND receipt_date < DATE '2023-01-01') IS NOT TRUE"


def weighted_component_likelihoods(prior, n, expected):
    """Return the weighted negative binomial likelihood of each count under each of the two mixture components."""
    log_gamma = np.vectorize(math.lgamma)
    return [
        weight
        * np.exp(
            log_gamma(shape + n)
            - math.lgamma(shape)
            - log_gamma(n + 1)
            - shape * np.log1p(expected / rate)
            - n * np.log1p(rate / expected)
        )
        for shape, rate, weight in [(*prior[:2], prior[4]), (*prior[2:4], 1 - prior[4])]
    ]


def assert_k_means(rows, data):
    pair_counts = [row for row in data.sql(CASE_COUNTS) if row["case_count"] >= 5]
    drug_case_counts = sorted((row["generic_name"], row["case_count"]) for row in rows)
    assert drug_case_counts == sorted(
        {(row["generic_name"], row["case_count"]) for row in pair_counts}
    )
    if not rows:
        return
    count_matrix = (
        pd.DataFrame(pair_counts)
        .pivot(index="generic_name", columns="reaction_term", values="n")
        .fillna(0)
    )
    profiles = count_matrix.loc[[row["generic_name"] for row in rows]].to_numpy(float)
    profiles = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    labels, assignments = np.unique(
        [row["cluster"] for row in rows], return_inverse=True
    )
    assert set(labels) <= set(range(10))
    assert len(labels) == min(10, len(np.unique(profiles.round(9), axis=0)))
    distances = np.array(
        [
            np.linalg.norm(profiles - profiles[assignments == k].mean(axis=0), axis=1)
            for k in range(len(labels))
        ]
    )
    assert np.allclose(
        [row["distance"] for row in rows],
        distances[assignments, range(len(rows))],
        atol=1e-6,
    )
    assert np.all(
        distances[assignments, range(len(rows))] <= distances.min(axis=0) + 0.002
    )


def test_fitted_prior_likelihood_is_independent_of_bin_width(spark, monkeypatch):
    rng = np.random.default_rng(5)
    expected = rng.lognormal(0, 1.5, 3000)
    n = rng.poisson(
        expected
        * np.where(
            rng.random(3000) < 0.2, rng.gamma(2, 5, 3000), rng.gamma(8, 1 / 8, 3000)
        )
    )
    n, expected = n[n > 0], expected[n > 0]
    counts_df = spark.createDataFrame(
        list(zip(n.tolist(), expected.tolist())), "n long, expected double"
    )

    def mean_log_likelihood(prior):
        return np.mean(
            np.log(
                sum(weighted_component_likelihoods(prior, n, expected))
                / (1 - sum(weighted_component_likelihoods(prior, 0, expected)))
            )
        )

    baseline = mean_log_likelihood(shrinkage.fit_prior(counts_df))
    monkeypatch.setattr(shrinkage, "BIN_WIDTH", 1.5)
    assert mean_log_likelihood(shrinkage.fit_prior(counts_df)) == pytest.approx(
        baseline, abs=1e-5
    )
