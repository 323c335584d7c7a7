"""Train a log-bilinear language model on the corpus and use it to score texts.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Every training token is
counted in a table that grows with the corpus. The most frequent tokens get their own symbol in the neural model.
The rest are hashed into classes by suffix and split their class's probability according to their counts:

    P(token | previous two tokens) = P(symbol | previous two symbols) * (count + 1) / (symbol mass)

Each class reserves a mass of 1 for out-of-vocabulary words, so the probabilities in any context sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from casewatch.functions import exprs
from casewatch.llm.arrays import (
    TokenizedTexts,
    ragged_to_lists,
    binary_to_ragged,
    row_sums,
    splitmix64,
    lists_to_ragged,
)
from casewatch.llm.corpus import row_struct, sanitize_text
from casewatch.llm.log_bilinear import AdaGradTrainer, LogBilinear
from casewatch.llm.tasks import Batches, map_slices, share, with_computed_columns
from casewatch.sources.scratch import materialize

# End-of-text token, which cannot collide with a word. It also pads the context before the first word.
END = ""

# Short tokens with a relative frequency of at least 1 / FREQUENT_ONE_IN go into a broadcast lookup, which bounds
# their number at FREQUENT_ONE_IN. Counts for all other tokens come from a join.
FREQUENT_ONE_IN, FREQUENT_BYTES = 1 << 21, 32


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Texts are hashed into `instalments` splits. For each split, every partition trains
    on its own texts and the weights are averaged. An epoch is one pass over all splits, and so over all tokens.
    """

    words: int = 1024
    classes: int = 512
    dimensions: int = 7
    epochs: int = 1
    instalments: int = 3
    rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The `frequent` tokens and their `counts`, with the end token first and the rest by descending count. The first
    `words` tokens get their own symbol, and all other tokens map to one of `classes` additional symbols.
    """

    frequent: pa.Array
    counts: np.ndarray
    words: int
    classes: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in `frequent` (-1 if absent) and its symbol ID."""
        indices = pc.index_in(tokens, self.frequent).fill_null(-1).to_numpy()
        data, offsets = binary_to_ragged(tokens)
        data = np.append(data, np.uint8(0))
        suffixes = np.zeros(len(tokens), np.uint64)
        for from_end in (1, 2, 3):
            suffixes = (
                suffixes << np.uint64(8)
                | data[np.maximum(offsets[1:] - from_end, offsets[:-1])]
            )
        classes = (splitmix64(suffixes) % np.uint64(self.classes)).astype(np.int64)
        return indices, np.where(
            (0 <= indices) & (indices < self.words), indices, self.words + classes
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` holds every training `token` and its `count`; `total` and `distinct` are the numbers
    of tokens and unique tokens. `masses` holds, for each symbol, the sum of count + 1 over its tokens.
    """

    counts: DataFrame
    total: int
    distinct: int
    vocabulary: Vocabulary
    masses: np.ndarray
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on each row's full `text`, including duplicates. A null text counts as one end token. Empty input gives
    a near-uniform distribution over symbols. The weights depend on the partitioning of `docs`; the counts do not.
    """
    texts = docs.select(sanitize_text().alias("text"))
    counts = map_slices(texts, _count_tokens, "token string, count bigint").groupBy(
        "token"
    )
    counts = materialize(counts.agg(F.sum("count").alias("count")))
    total, distinct, end_count = counts.selectExpr(
        "coalesce(sum(count), 0)",
        "count(*)",
        f"coalesce(sum(count) FILTER (WHERE token = '{END}'), 0)",
    ).first()

    is_frequent = (col("count") >= total / FREQUENT_ONE_IN) & octet_length(
        "token"
    ).between(1, FREQUENT_BYTES)
    frequent = (
        counts.where(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    vocabulary = Vocabulary(
        pa.concat_arrays([pa.array([END]), *frequent["token"].chunks]),
        np.append(end_count, frequent["count"].to_numpy()),
        min(config.words, len(frequent) + 1),
        config.classes,
    )
    broadcast_vocab = share(docs, vocabulary)
    masses = _compute_symbol_totals(counts, broadcast_vocab)

    network = LogBilinear.initial(masses / masses.sum(), config.dimensions, config.seed)
    for step in range(config.epochs * config.instalments):
        split_df = texts.where(
            pmod(xxhash64("text"), config.instalments) == step % config.instalments
        )
        network = _train_round(
            split_df,
            broadcast_vocab,
            network,
            config.rate / (1 + step),
            [config.seed, step],
        )
    return LanguageModel(counts, total, distinct, vocabulary, masses, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `docs` without `text`, adding or overwriting `n_tokens`, `n_known` (tokens seen in training), `score`
    (log10 probability of the full text) and `base_score` (the same under a unigram model with add-one smoothing).

    A null text is scored as one end token. Each input row produces one output row, even for duplicate IDs or rows.
    """
    broadcast = share(docs, (model.vocabulary, model.masses, model.network))
    rows = docs.select(
        row_struct().withField("score", lit(0.0)).dropFields("text").alias("row"),
        "text",
    )
    schema = (
        "n_tokens bigint, log_counts double, log_symbols double, rare array<string>"
    )
    rows = with_computed_columns(
        rows,
        sanitize_text(),
        lambda texts: _score_slice(texts, *broadcast.value),
        schema,
    )
    # Materialize so that the generated row IDs stay stable across task retries.
    rows = materialize(
        rows.drop("text").withColumn("number", monotonically_increasing_id())
    )

    rare_stats = (
        rows.select("number", explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("number")
        .agg(
            *exprs("count(*) AS rare_known", "sum(log10(count + 1)) AS rare_log_counts")
        )
    )
    log_counts = expr("log_counts + coalesce(rare_log_counts, 0)")
    row = (
        col("row")
        .withField("n_tokens", col("n_tokens"))
        .withField(
            "n_known",
            expr(
                f"if({model.total} > 0, n_tokens - n_rare + coalesce(rare_known, 0), 0)"
            ),
        )
        .withField(
            "base_score",
            log_counts - col("n_tokens") * log10(model.total + model.distinct + 1),
        )
        .withField("score", log_counts + col("log_symbols"))
    )
    return (
        rows.withColumn("n_rare", size("rare"))
        .join(rare_stats, "number", "left")
        .select(inline(array(row)))
    )


def _count_tokens(parts: Batches) -> Iterator[dict[str, object]]:
    for batch in parts:
        words = TokenizedTexts.split(pc.ascii_lower(batch["text"]))
        tokens = pa.concat_arrays([words.distinct, pa.array([END])])
        yield {"token": tokens, "count": np.append(np.bincount(words.ids), len(batch))}


def _compute_symbol_totals(counts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    n_symbols = vocabulary.value.words + vocabulary.value.classes

    def look_up_symbols(tokens: pa.Array) -> dict[str, object]:
        return {"symbol": vocabulary.value.look_up(tokens)[1]}

    by_symbol = with_computed_columns(
        counts, col("token"), look_up_symbols, "symbol bigint"
    ).groupBy("symbol")
    masses = (np.arange(n_symbols) >= vocabulary.value.words).astype(np.int64)
    for symbol, mass in by_symbol.agg(F.sum(col("count") + 1)).collect():
        masses[symbol] += mass
    return np.maximum(masses, 1)


def _build_examples(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a (3, n) trigram array: the two preceding symbols and the target for each token, including end tokens."""
    tokens = np.insert(symbols, offsets[1:], 0)
    previous = np.roll(tokens, 1)
    return np.stack([np.roll(tokens, 2) * (previous != 0), previous, tokens])


def _train_round(
    texts: DataFrame,
    vocabulary: Broadcast,
    start: LogBilinear,
    learning_rate: float,
    seed: list[int],
) -> LogBilinear:
    """Train a copy of `start` on each partition and average the results, weighted by token count."""

    def train_partition(parts: Batches) -> Iterator[dict[str, object]]:
        trainer = AdaGradTrainer(
            start,
            learning_rate,
            np.random.default_rng([*seed, TaskContext.get().partitionId()]),
        )
        for batch in parts:
            words = TokenizedTexts.split(pc.ascii_lower(batch["text"]))
            trainer.learn(
                _build_examples(
                    vocabulary.value.look_up(words.distinct)[1][words.ids],
                    words.offsets,
                )
            )
        if trainer.seen:
            n_rows, width = trainer.model.weights.shape
            weights = ragged_to_lists(
                trainer.model.weights.ravel(), np.arange(n_rows + 1) * width
            )
            yield {
                "row": np.arange(n_rows),
                "tokens": np.full(n_rows, float(trainer.seen)),
                "weights": weights,
            }

    mean = array(
        *exprs(
            *(
                f"sum(tokens * weights[{i}]) / sum(tokens)"
                for i in range(start.weights.shape[1])
            )
        )
    )
    partition_weights = map_slices(
        texts, train_partition, "row bigint, tokens double, weights array<float>"
    )
    averaged = (
        partition_weights.groupBy("row")
        .agg(mean.alias("weights"))
        .toArrow()
        .sort_by("row")
    )
    weights = lists_to_ragged(averaged["weights"].combine_chunks())[0]
    return (
        LogBilinear(start.unigram, weights.reshape(start.weights.shape))
        if len(averaged)
        else start
    )


def _score_slice(
    texts: pa.Array, vocabulary: Vocabulary, masses: np.ndarray, network: LogBilinear
) -> dict[str, object]:
    """Return each text's partial scores and the `rare` tokens whose counts require a join."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    indices, symbols = vocabulary.look_up(words.distinct)
    log_counts = np.log10(np.where(indices < 0, 0, vocabulary.counts[indices]) + 1)
    rare = np.flatnonzero((indices < 0)[words.ids])

    examples = _build_examples(symbols[words.ids], words.offsets)
    offsets = words.offsets + np.arange(len(texts) + 1)
    log_symbols = (
        network.log_probabilities(examples) / np.log(10)
        - np.log10(masses)[examples[-1]]
    )
    return {
        "n_tokens": np.diff(offsets),
        "log_counts": row_sums(log_counts[words.ids], words.offsets)
        + log10(vocabulary.counts[0] + 1),
        "log_symbols": row_sums(log_symbols, offsets),
        "rare": ragged_to_lists(
            words.distinct.take(words.ids[rare]), np.searchsorted(rare, words.offsets)
        ),
    }
