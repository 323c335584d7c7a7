"""The gamma-Poisson shrinker (DuMouchel, 1999) for a table of observed counts `n` and `expected` counts."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, inline, lit

from casewatch.functions import exprs
from casewatch.functions.arithmetic import digamma, log_gamma

# For the initial fit, rows whose n and expected agree within this relative tolerance are binned (DuMouchel and
# Pregibon, 2001). Counts up to 1e11 produce fewer than a million bins, regardless of the number of rows.
BIN_WIDTH = 0.04

# Bound on the logarithm of each shape and rate and on the log-odds of the weight.
_LOG_LIMIT = 14.0


class Prior(NamedTuple):
    """A mixture of two gamma distributions. The defaults are the conventional initial values for the fit."""

    first_shape: float = 0.2
    first_rate: float = 0.1
    second_shape: float = 2.0
    second_rate: float = 4.0
    first_weight: float = 1 / 3

    def components(self) -> list[tuple[float, float, float]]:
        """Return the shape, rate and weight of each mixture component."""
        return [
            (self.first_shape, self.first_rate, self.first_weight),
            (self.second_shape, self.second_rate, 1 - self.first_weight),
        ]


def fit_prior(counts: DataFrame) -> Prior:
    """Fit the prior by maximising the zero-truncated likelihood, since the input contains only positive counts.

    An in-memory fit on binned data provides a warm start. Spark then refines it on the exact rows, one pass per step.
    """
    bins = (
        counts.groupBy(
            *exprs(f"floor(ln(n) / {BIN_WIDTH})", f"floor(ln(expected) / {BIN_WIDTH})")
        )
        .agg(*exprs("avg(n) AS n", "avg(expected) AS expected", "count(*) AS size"))
        .toArrow()
    )
    if not bins.num_rows:
        return Prior()
    n, expected, bin_sizes = (
        bins[column].to_numpy() for column in ("n", "expected", "size")
    )
    distinct_n, inverse_indices = np.unique(n, return_inverse=True)

    def binned_loss(point: np.ndarray) -> float:
        log_joint, prob_positive = [], 0.0
        for shape, rate, weight in _params_to_prior(point).components():
            log_coefficients = np.array(
                [math.lgamma(shape + k) - math.lgamma(k + 1) for k in distinct_n]
            ) - math.lgamma(shape)
            log_prob_zero = -shape * np.log1p(expected / rate)
            log_joint.append(
                math.log(weight)
                + log_coefficients[inverse_indices]
                + log_prob_zero
                - n * np.log1p(rate / expected)
            )
            prob_positive = prob_positive - weight * np.expm1(log_prob_zero)
        return -np.average(
            np.logaddexp(*log_joint) - np.log(prob_positive), weights=bin_sizes
        )

    *gamma_params, weight = Prior()
    initial_point = np.log([*gamma_params, weight / (1 - weight)])
    warm_start, inverse_hessian = _minimize_bfgs(
        lambda points: np.array([binned_loss(point) for point in points]), initial_point
    )
    return _params_to_prior(
        _minimize_bfgs(
            partial(_exact_losses, counts), warm_start, inverse_hessian, tolerance=1e-4
        )[0]
    )


def with_ebgm(counts: DataFrame, prior: Prior) -> DataFrame:
    """Add `ebgm`, the posterior geometric mean of each row's observed-to-expected ratio."""
    log_joint, log_means = [], []
    for shape, rate, weight in prior.components():
        constant = math.log(weight) - math.lgamma(shape)
        log_joint.append(
            f"({constant!r}D + {log_gamma(f'n + {shape!r}D')} - {shape!r}D * log1p(expected / {rate!r}D)"
            f" - n * log1p({rate!r}D / expected))"
        )
        log_means.append(f"({digamma(f'n + {shape!r}D')} - ln(expected + {rate!r}D))")
    return counts.selectExpr(
        "*", f"1 / (1 + exp({log_joint[1]} - {log_joint[0]})) AS in_first"
    ).selectExpr(
        *counts.columns,
        f"exp(in_first * {log_means[0]} + (1 - in_first) * {log_means[1]}) AS ebgm",
    )


def _params_to_prior(point: np.ndarray) -> Prior:
    *gamma_params, odds = np.exp(np.clip(point, -_LOG_LIMIT, _LOG_LIMIT)).tolist()
    return Prior(*gamma_params, odds / (1 + odds))


def _exact_losses(counts: DataFrame, points: np.ndarray) -> np.ndarray:
    """Compute the mean negative log-likelihood over all rows for each parameter vector in `points`."""
    log_joint, prob_positive_terms = [], []
    for component in "ab":
        log_prob_zero = f"(-{component}.shape * log1p(expected / {component}.rate))"
        log_coefficient = (
            f"{log_gamma(f'n + {component}.shape')} - {log_gamma(f'{component}.shape')}"
        )
        log_joint.append(
            f"ln({component}.weight) + {log_coefficient} + {log_prob_zero} - n * log1p({component}.rate / expected) AS in_{component}"
        )
        prob_positive_terms.append(f"-{component}.weight * expm1({log_prob_zero})")
    priors = [
        {"point": index}
        | {
            component: dict(zip(("shape", "rate", "weight"), values))
            for component, values in zip("ab", components)
        }
        for index, components in enumerate(
            _params_to_prior(point).components() for point in points
        )
    ]
    gamma_schema = "struct<shape: double, rate: double, weight: double>"
    priors_column = from_json(
        lit(json.dumps(priors)),
        f"array<struct<point: int, a: {gamma_schema}, b: {gamma_schema}>>",
    )
    losses_df = (
        counts.select("n", "expected", inline(priors_column))
        .selectExpr(
            "point",
            *log_joint,
            f"ln({' '.join(prob_positive_terms)}) + {log_gamma('n + 1')} AS scale",
        )
        .groupBy("point")
        .agg(expr("avg(scale - greatest(in_a, in_b) - log1p(exp(-abs(in_a - in_b))))"))
    )
    return np.array([loss for _, loss in sorted(losses_df.collect())])


def _minimize_bfgs(
    loss_fn: Callable[[np.ndarray], np.ndarray],
    point: np.ndarray,
    inverse_hessian: np.ndarray | None = None,
    tolerance: float = 1e-5,
) -> tuple[np.ndarray, np.ndarray]:
    """Run BFGS with central-difference gradients and return the solution and its approximate inverse Hessian.

    If a step fails to reduce the loss, retry once with steepest descent.
    """
    identity = np.eye(len(point))
    inverse_hessian = identity if inverse_hessian is None else inverse_hessian

    def loss_and_gradient(x: np.ndarray) -> tuple[float, np.ndarray]:
        losses = loss_fn(np.vstack([x, x + 1e-4 * identity, x - 1e-4 * identity]))
        return losses[0], np.subtract(*losses[1:].reshape(2, -1)) / 2e-4

    loss, gradient = loss_and_gradient(point)
    while np.abs(gradient).max() > tolerance:
        step = -inverse_hessian @ gradient
        step /= max(1.0, np.abs(step).max())
        while (trial := loss_and_gradient(point + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-7:
            step /= 4
        if loss - trial[0] < 1e-11:
            if inverse_hessian is identity:
                break
            inverse_hessian = identity
            continue
        point, gradient_delta, (loss, gradient) = (
            point + step,
            trial[1] - gradient,
            trial,
        )
        if gradient_delta @ step > 0:
            update_matrix = identity - np.outer(step, gradient_delta) / (
                gradient_delta @ step
            )
            inverse_hessian = (
                update_matrix @ inverse_hessian @ update_matrix.T
                + np.outer(step, step) / (gradient_delta @ step)
            )
    return point, inverse_hessian
