"""Document-level toxicity scoring on text normalized by `deobfuscation`.

The score comes from a logistic regression over a learned lexicon. Its features are the terms present in a text and
their concentration in its most toxic passage, so a toxic passage counts as much in a long text as in a short one.
A term is a deobfuscated word or a prefix of one, which also matches unseen suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    log,
    struct,
    xxhash64,
)

from casewatch.functions import exprs
from casewatch.llm.arrays import (
    TokenizedTexts,
    ragged_to_lists,
    hash_strings,
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
    run_starts,
    splitmix64,
    sigmoid,
    lists_to_ragged,
)
from casewatch.llm.corpus import sanitize_text
from casewatch.llm.deobfuscation import CharacterModel
from casewatch.llm.tasks import (
    SMALL_SLICE_BYTES,
    Batches,
    map_slices,
    share,
    with_computed_columns,
)
from casewatch.sources.scratch import materialize

THRESHOLD = 0.7

STEM_LENGTHS = (4, 5, 6, 7)
PASSAGE_WORDS = 256

# Priors: the odds that a term is offensive, and the candidate rates at which an offensive term's occurrences fall
# in toxic texts.
_PRIOR_ODDS = 1e-5
_OFFENSIVE_TOXIC_RATES = (0.995, 0.9, 0.75)

_NUM_ITERATIONS = 500


@dataclass(frozen=True)
class Lexicon:
    """Learned `terms` and their `strengths`, from 0 to 1, as indicators of toxicity."""

    terms: pa.Array
    strengths: np.ndarray

    def features(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each deobfuscated text's distinct term indices (`terms`) and highest passage strength (`burst`)."""
        words = TokenizedTexts.split(texts)
        vocab_size = max(len(self.terms), 1)
        term_ids = np.stack(
            [
                pc.index_in(form, self.terms).fill_null(-1).to_numpy()
                for form in _expand_word_forms(words.distinct)
            ]
        )
        match_positions = np.flatnonzero((term_ids >= 0).any(axis=0)[words.ids])
        text_idx = np.searchsorted(words.offsets, match_positions, "right") - 1
        term_ids = term_ids[:, words.ids[match_positions]]

        # Integer sums are exact, so a text's result does not depend on the other texts in the batch.
        prefix_sums = lengths_to_offsets(
            np.rint(1000 * np.append(self.strengths, 0)[term_ids].max(axis=0)).astype(
                np.int64
            )
        )
        window_ends = np.searchsorted(
            match_positions,
            np.minimum(match_positions + PASSAGE_WORDS, words.offsets[text_idx + 1]),
        )
        bursts = np.zeros(len(texts))
        np.maximum.at(
            bursts, text_idx, (prefix_sums[window_ends] - prefix_sums[:-1]) / 1000
        )

        text_idx, term_idx = np.divmod(
            np.unique((text_idx * vocab_size + term_ids)[term_ids >= 0]), vocab_size
        )
        return {
            "terms": ragged_to_lists(
                term_idx, np.searchsorted(text_idx, range(len(texts) + 1))
            ),
            "burst": pa.array(bursts),
        }


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. `weights` holds the intercept, the burst coefficient, then one per lexicon term."""

    characters: CharacterModel
    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        columns, values, offsets = _build_design_matrix(
            **self.lexicon.features(self.characters.restore_words(texts))
        )
        return sigmoid(row_sums(self.weights[columns] * values, offsets))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Fit a toxicity model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic`: 0 or 1).

    The character model is fitted on all texts. The classifier is fitted on at most `max_examples` labelled documents,
    sampled by a hash of their ids, and has at most `max_terms` terms. Null ids and null labels are ignored. Duplicate
    texts and labels are collapsed into one example, which is toxic if any of its labels is. Without labels,
    every text scores 0.5.
    """
    char_model = CharacterModel.fit(docs)
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("max(toxic) > 0 AS toxic"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))

    shared_model = share(docs, char_model)

    def deobfuscate(texts: pa.Array) -> dict[str, object]:
        return {"text": shared_model.value.restore_words(texts)}

    deobfuscated = with_computed_columns(
        examples, col("text"), deobfuscate, "text string", SMALL_SLICE_BYTES
    )
    deobfuscated = materialize(deobfuscated.select("toxic", "text"))
    lexicon = _learn_lexicon(deobfuscated, max_terms)
    features = with_computed_columns(
        deobfuscated, col("text"), lexicon.features, "terms array<int>, burst double"
    )
    feature_counts = features.groupBy("terms", "burst").agg(
        *exprs("count(*) AS n", "count_if(toxic) AS toxic")
    )
    weights = _fit_logistic(
        feature_counts.orderBy("terms", "burst").toArrow(), len(lexicon.terms)
    )
    return ToxicityModel(char_model, lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, from 0 to 1, computed only from the full `text`. Null or empty text scores the same as
    text with no lexicon terms. Rows are scored independently; duplicate rows and other columns are preserved.
    """
    shared_model = share(docs, model)
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: {"score": shared_model.value.scores(texts)},
        "score double",
        SMALL_SLICE_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.where(col("score") < threshold).select("row.*")


def _expand_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the terms for each word: the full word terminated by ".", and its prefixes."""
    terminated = pc.binary_join_element_wise(words, "", ".")
    return [
        terminated,
        *(pc.utf8_slice_codeunits(terminated, 0, length) for length in STEM_LENGTHS),
    ]


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the text index, term index and context of up to two occurrences per term and text.

    A context is a hash of the two adjacent words. Counting distinct contexts stops near-duplicates and repeated lines
    from being treated as independent evidence, and the cap of two stops long texts from dominating the counts.
    """
    words = TokenizedTexts.split(texts)
    hashes = hash_strings(words.distinct)[words.ids]
    prev_hashes = np.roll(hashes, 1)
    next_hashes = np.roll(hashes, -1)
    starts = words.offsets[:-1][np.diff(words.offsets) > 0]
    prev_hashes[starts], next_hashes[starts - 1] = 0, 0
    contexts = (
        splitmix64(splitmix64(prev_hashes) ^ next_hashes) >> np.uint64(33)
    ).astype(np.int32)

    forms = _expand_word_forms(words.distinct)
    terms = pa.concat_arrays(forms).dictionary_encode()
    token_term_ids = terms.indices.to_numpy().reshape(len(forms), len(words.distinct))[
        :, words.ids
    ]
    keys = (
        offsets_to_row_indices(words.offsets) * len(terms.dictionary) + token_term_ids
    ).T.ravel()
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    contexts = contexts[order // len(forms)]
    min_contexts = np.minimum.reduceat(contexts, starts)
    max_contexts = np.maximum.reduceat(contexts, starts)
    keys = keys[order[starts]]
    has_second_context = min_contexts != max_contexts
    text_idx, term_idx = np.divmod(
        np.concatenate([keys, keys[has_second_context]]), max(len(terms.dictionary), 1)
    )
    return (
        terms.dictionary,
        text_idx,
        term_idx,
        np.concatenate([min_contexts, max_contexts[has_second_context]]),
    )


def _collect_term_stats(parts: Batches) -> Iterator[dict[str, object]]:
    """Yield term occurrences with their contexts for toxic texts, and only occurrence counts for clean texts."""
    for batch in parts:
        toxic_texts = batch["text"].filter(batch["toxic"])
        terms, text_idx, term_idx, contexts = _extract_term_occurrences(toxic_texts)
        lengths = pc.binary_length(toxic_texts).take(text_idx)
        yield {
            "term": terms.take(term_idx),
            "context": contexts,
            "length": lengths,
            "clean": np.zeros_like(term_idx),
        }

        terms, _, term_idx, _ = _extract_term_occurrences(
            batch["text"].filter(pc.invert(batch["toxic"]))
        )
        nulls = pa.nulls(len(terms), pa.int32())
        yield {
            "term": terms,
            "context": nulls,
            "length": nulls,
            "clean": np.bincount(term_idx),
        }


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Select the terms with the highest posterior odds of being offensive rather than following the base rate.

    A word is far more likely to occur by chance in a long text, so an occurrence in a short one is stronger evidence.
    """
    avg_length = (
        examples.where("toxic")
        .selectExpr("coalesce(avg(octet_length(text)), 1)")
        .first()[0]
    )
    counts = materialize(
        map_slices(
            examples,
            _collect_term_stats,
            "term string, context int, length int, clean bigint",
            SMALL_SLICE_BYTES,
        )
        .groupBy("term", "context")
        .agg(*exprs("max(length) AS length", "sum(clean) AS clean"))
        .groupBy("term")
        .agg(
            *exprs("count(context) AS toxic", "sum(clean) AS clean"),
            F.sum(log(0.5 + 0.5 * avg_length / col("length"))).alias("brevity"),
        )
    )
    toxic_total, clean_total = counts.selectExpr(
        "coalesce(sum(toxic), 0)", "coalesce(sum(clean), 0)"
    ).first()
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    log_bayes_factors = [
        col("brevity")
        + col("toxic") * np.log(rate / base_rate)
        + col("clean") * np.log((1 - rate) / (1 - base_rate))
        for rate in (
            base_rate + (1 - base_rate) * excess for excess in _OFFENSIVE_TOXIC_RATES
        )
    ]
    top_terms = (
        counts.withColumn(
            "log_odds", greatest(*log_bayes_factors) + np.log(_PRIOR_ODDS)
        )
        .where(col("log_odds") > np.log(_PRIOR_ODDS) / 2)
        .orderBy(desc("log_odds"), "term")
        .limit(max_terms)
        .selectExpr(
            "term", "toxic / (toxic + clean) / (1 + exp(-log_odds)) AS strength"
        )
        .toArrow()
    )
    return Lexicon(top_terms["term"].combine_chunks(), top_terms["strength"].to_numpy())


def _build_design_matrix(
    terms: pa.Array, burst: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse design matrix in CSR form: column indices, values and row offsets."""
    term_ids, offsets = lists_to_ragged(terms)
    insert_positions = np.repeat(offsets[:-1], 2)
    columns = np.insert(term_ids + 2, insert_positions, np.tile([0, 1], len(terms)))
    values = np.ones(len(columns))
    values[columns == 1] = np.log1p(burst.to_numpy())
    return columns, values, offsets + 2 * np.arange(len(offsets))


def _fit_logistic(feature_counts: pa.Table, terms: int) -> np.ndarray:
    """Fit L2-regularized logistic regression with accelerated gradient steps scaled by per-weight curvature bounds."""
    columns, values, offsets = _build_design_matrix(
        feature_counts["terms"].combine_chunks(),
        feature_counts["burst"].combine_chunks(),
    )
    text_counts = feature_counts["n"].to_numpy()
    toxic_counts = feature_counts["toxic"].to_numpy()
    row_idx = offsets_to_row_indices(offsets)
    l2_penalty = np.concatenate([[0.01, 0.1], np.ones(terms)])
    curvature = (
        l2_penalty
        + np.bincount(
            columns,
            values * (text_counts * row_sums(values, offsets))[row_idx],
            len(l2_penalty),
        )
        / 4
    )
    weights = lookahead = np.zeros(len(l2_penalty))
    for step in range(_NUM_ITERATIONS):
        residuals = toxic_counts - text_counts * sigmoid(
            row_sums(lookahead[columns] * values, offsets)
        )
        updated = (
            lookahead
            + (
                np.bincount(columns, values * residuals[row_idx], len(l2_penalty))
                - l2_penalty * lookahead
            )
            / curvature
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights
