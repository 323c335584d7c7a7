"""A log-bilinear language model over a fixed set of symbols, trained by noise-contrastive estimation (NCE).

The two preceding symbols predict a vector, r(a) A + r(b) B. A symbol's logit is the dot product of that vector with
its embedding, plus its bias (Mnih and Hinton, 2007). Training only distinguishes the target from a few unigram noise
samples, so it never sums over all symbols (Mnih and Teh, 2012). Scoring computes the exact softmax.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from casewatch.llm.arrays import sigmoid

BATCH_SIZE = 2048
NUM_NOISE_SAMPLES = 8

# Number of consecutive examples in a batch that share noise samples, so noise logits become matrix products.
_NOISE_SHARING_FACTOR = 64


class LogBilinear:
    """`unigram` holds strictly positive symbol probabilities. `weights` holds all trainable parameters: one row per
    symbol, with its embedding and its bias relative to the unigram model, followed by the rows of A and B.
    """

    def __init__(self, unigram: np.ndarray, weights: np.ndarray):
        self.unigram = unigram
        self.weights = weights.astype(np.float32)

    @classmethod
    def initial(cls, unigram: np.ndarray, dimensions: int, seed: int) -> LogBilinear:
        embeddings = np.random.default_rng(seed).normal(
            0, 0.1, (len(unigram), dimensions)
        )
        context_weights = np.tile(0.5 * np.eye(dimensions), (2, 1))
        return cls(
            unigram, np.pad(np.vstack([embeddings, context_weights]), ((0, 0), (0, 1)))
        )

    @property
    def symbols(self) -> np.ndarray:
        return self.weights[: len(self.unigram)]

    @property
    def positions(self) -> np.ndarray:
        return self.weights[len(self.unigram) :, :-1].reshape(
            2, -1, self.weights.shape[1] - 1
        )

    def predictions(self) -> np.ndarray:
        """Return each symbol's contribution per context position. The last components sum to 1 to apply the bias."""
        return np.pad(
            self.symbols[:, :-1] @ self.positions,
            ((0, 0), (0, 0), (0, 1)),
            constant_values=0.5,
        )

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return ln P(c | a, b), where a, b and c are the rows of `examples`."""
        far, near, log_normalizers = self._tables
        (a, b, c), size = examples, len(self.unigram)
        return (
            far.take(a * size + c)
            + near.take(b * size + c)
            - log_normalizers.take(a * size + b)
        )

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logit and log-normalizer tables. Logits add across positions, so one matrix product covers all contexts."""
        far, near = self.predictions() @ self.symbols.T
        near += np.log(self.unigram, dtype=np.float32)
        far -= far.max(axis=1, keepdims=True)
        near -= near.max(axis=1, keepdims=True)
        return far, near, np.log(np.exp(far) @ np.exp(near).T)

    def gradient(self, examples: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the NCE log-likelihood gradient. Each row of `noise` is shared by an equal-sized chunk of examples."""
        (a, b, c), (n_groups, n_samples), (size, width) = (
            examples,
            noise.shape,
            self.symbols.shape,
        )
        far, near = self.predictions()
        predicted = far.take(a, axis=0) + near.take(b, axis=0)
        grouped = predicted.reshape(n_groups, -1, width)
        target_emb = self.symbols.take(c, axis=0)
        noise_emb = self.symbols[noise]

        target_error = sigmoid(
            np.log(n_samples, dtype=np.float32)
            - np.einsum("ij,ij->i", predicted, target_emb)
        )[:, None]
        noise_error = sigmoid(
            grouped @ noise_emb.transpose(0, 2, 1) - np.log(n_samples, dtype=np.float32)
        )
        pred_grad = target_error * target_emb - (noise_error @ noise_emb).reshape(
            -1, width
        )
        context_grad = np.stack(
            [_sum_by_group(a, pred_grad, size), _sum_by_group(b, pred_grad, size)]
        )[:, :, :-1]

        gradient = np.zeros_like(self.weights)
        gradient[:size] = _sum_by_group(c, target_error * predicted, size)
        gradient[:size] -= _sum_by_group(
            noise.ravel(),
            (noise_error.transpose(0, 2, 1) @ grouped).reshape(-1, width),
            size,
        )
        gradient[:size, :-1] += (context_grad @ self.positions.transpose(0, 2, 1)).sum(
            axis=0
        )
        gradient[size:, :-1] = (self.symbols[:, :-1].T @ context_grad).reshape(
            -1, width - 1
        )
        return gradient


class AdaGradTrainer:
    """Trains a copy of a model with AdaGrad."""

    def __init__(
        self, start: LogBilinear, learning_rate: float, rng: np.random.Generator
    ):
        self.model = LogBilinear(start.unigram, start.weights)
        self.seen = 0
        self._rate = learning_rate
        self._random = rng
        self._cumulative = np.cumsum(start.unigram)[:-1]
        self._squares = np.ones_like(self.model.weights)

    def learn(self, examples: np.ndarray) -> None:
        """Train for one pass over the shuffled examples, padding the last batch with examples from the first."""
        count = examples.shape[1]
        examples = examples[
            :,
            np.resize(
                self._random.permutation(count), count + -count % _NOISE_SHARING_FACTOR
            ),
        ]
        for batch in np.split(examples, range(BATCH_SIZE, count, BATCH_SIZE), axis=1):
            noise = np.searchsorted(
                self._cumulative,
                self._random.random(
                    (batch.shape[1] // _NOISE_SHARING_FACTOR, NUM_NOISE_SAMPLES)
                ),
            )
            gradient = self.model.gradient(batch, noise)
            self._squares += gradient**2
            self.model.weights += self._rate * gradient / np.sqrt(self._squares)
        self.seen += count


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T],
        axis=1,
        dtype=np.float32,
    )
