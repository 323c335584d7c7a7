"""Language identification for web pages by Bayesian fusion of four kinds of evidence.

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | host)

The text model is naive Bayes over hashed byte 4-grams. Everything else is estimated from the input pages by
aggregating the text model's probabilities (soft votes): the accuracy of declared languages, and the language
distribution per host, domain and top-level domain (TLD). Each level of that hierarchy is smoothed towards its parent,
and a page's own vote is excluded from its prior (leave-one-out).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    when,
    zip_with,
)

from casewatch.llm.arrays import (
    ragged_to_lists,
    binary_to_ragged,
    concat_ranges,
    row_sums,
)
from casewatch.llm.corpus import row_struct, sanitize_text
from casewatch.llm.html_blocks import read_page
from casewatch.llm.main_text import extract_page_text
from casewatch.llm.tasks import share, distributed_bincount, with_computed_columns
from casewatch.sources.scratch import materialize_lookup, materialize

# The model has 2**GRAM_BITS hash buckets per language and supports at most MAX_LANGUAGES languages.
GRAM_BITS, MAX_LANGUAGES = 16, 256

# Adjacent n-grams are highly correlated, so several count as one observation, and observations per text are capped.
GRAMS_PER_OBSERVATION, MAX_OBSERVATIONS = 8, 20

# Smoothing strength: the weight of the parent level's prior, as a pseudo-count of pages.
PRIOR_PAGES = 8.0

# Prior probabilities that a page's language matches its declaration and its country TLD, respectively.
DECLARED_ACCURACY, SUFFIX_ACCURACY = 0.9, 0.8

# Country-specific TLDs, grouped by their predominant language.
TLDS_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au edu gov ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_URL_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes text model. `log_chances` has one row of n-gram bucket log-probabilities per language."""

    languages: list[str]
    log_chances: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of temperature-scaled log-likelihoods per text, shifted so that its maximum is 0."""
        buckets, offsets = _hash_ngrams(texts)
        scores = np.stack(
            [
                row_sums(log_probs.take(buckets), offsets)
                for log_probs in self.log_chances
            ],
            axis=1,
        )
        temperature = (
            GRAMS_PER_OBSERVATION + np.diff(offsets)[:, None] / MAX_OBSERVATIONS
        )
        return (scores - scores.max(axis=1, keepdims=True)) / temperature


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit the model by counting the n-grams of each full `text` per `lang`. Unlabelled rows are ignored; if no rows
    are labelled, the only language is `und` (undetermined)."""
    labelled = docs.where("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = languages or ["und"]

    def compute_bin_indices(batch: pa.RecordBatch) -> np.ndarray:
        buckets, offsets = _hash_ngrams(batch["text"])
        language_ids = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        return np.repeat(language_ids << GRAM_BITS, np.diff(offsets)) + buckets

    counts = distributed_bincount(
        labelled, compute_bin_indices, len(languages) << GRAM_BITS
    ).reshape(len(languages), -1)
    # Smooth with the cross-language mean and a uniform floor so foreign names or unseen characters cannot dominate.
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages,
        np.log(
            0.98 * probs + 0.01 * probs.mean(axis=0) + 0.01 / 2**GRAM_BITS,
            dtype=np.float32,
        ),
    )


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Drop `html` from `pages` and add or replace `language`, its `confidence`, `text_language` (predicted from the
    text alone), `declared_language` and `host`.

    Missing evidence is neutral: null or empty HTML, an absent or unsupported declared language, or a null URL.
    Ties go to the first language in code point order. Duplicate rows are preserved, and each contributes a vote.
    """
    features = materialize(_extract_page_features(pages, model))
    num_languages = len(model.languages)
    vote_sums = array(*(F.sum(col("vote")[i]) for i in range(num_languages)))

    declaration_votes = np.zeros((num_languages + 1, num_languages))
    for declared_index, sums in features.groupBy("declared").agg(vote_sums).collect():
        declaration_votes[declared_index] = sums
    global_prior = (declaration_votes.sum(axis=0) + 1) / (
        declaration_votes.sum() + num_languages
    )

    hosts = materialize(
        features.where("host != ''").groupBy(*_URL_LEVELS).agg(vote_sums.alias("vote"))
    )
    url_votes = hosts.withColumnRenamed("vote", "host_votes")
    for level in _URL_LEVELS[:-1]:
        url_votes = url_votes.join(
            materialize_lookup(
                hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes"))
            ),
            level,
        )
    scored = features.join(
        materialize_lookup(url_votes.drop("suffix", "domain")), "host", "left"
    )
    scored = scored.withColumn("prior", _tld_prior(model.languages, global_prior))
    for level in _URL_LEVELS:
        other_votes = zip_with(
            f"{level}_votes",
            "vote",
            lambda total, own_vote: greatest(total - own_vote, lit(0.0)),
        )
        smoothed = zip_with(
            other_votes,
            "prior",
            lambda observed, parent_prior: observed + PRIOR_PAGES * parent_prior,
        )
        scored = scored.withColumn("prior", coalesce(smoothed, "prior")).withColumn(
            "prior", _normalize_probs("prior")
        )

    declaration_probs = lit(_estimate_declaration_probs(declaration_votes).tolist())[
        col("declared")
    ]
    joint_probs = zip_with(
        zip_with("vote", "prior", lambda a, b: a * b),
        declaration_probs,
        lambda a, b: a * b,
    )
    scored = scored.withColumn("posterior", joint_probs).withColumn(
        "posterior", _normalize_probs("posterior")
    )
    row = (
        col("row")
        .withField("language", _most_likely_language("posterior", model.languages))
        .withField("confidence", array_max("posterior"))
        .withField("text_language", _most_likely_language("vote", model.languages))
        .withField("declared_language", col("declared_language"))
        .withField("host", nullif("host", lit("")))
    )
    return scored.select(inline(array(row)))


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the 4-gram ending at each byte of the lower-cased texts to a bucket. N-grams never cross text boundaries."""
    data, offsets = binary_to_ragged(pc.utf8_lower(texts))
    padded = np.concatenate([np.zeros(4, np.uint8), data])
    ngrams = np.ndarray(len(data), ">u4", padded, offset=1, strides=1).astype(np.uint32)
    prefix_lens = np.minimum(np.diff(offsets), 3)
    ngrams[concat_ranges(offsets[:-1], prefix_lens)] &= (
        (256 << 8 * concat_ranges(0 * prefix_lens, prefix_lens)) - 1
    ).astype(np.uint32)
    return (ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)).astype(
        np.int64
    ), offsets


def _extract_page_features(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return each `row` with its text `vote`, 1-based `declared` language index (0 if unknown) and URL components."""
    shared_model = share(pages, model)

    def parse_and_score(htmls: pa.Array) -> dict[str, object]:
        texts, declared_languages = [], []
        for page in map(read_page, htmls.to_pylist()):
            texts.append(
                extract_page_text(page) or " ".join(block.text for block in page.blocks)
            )
            declared_languages.append(page.language)
        likelihoods = np.exp(
            shared_model.value.log_likelihoods(pa.array(texts, pa.string()))
        )
        votes = (likelihoods / likelihoods.sum(axis=1, keepdims=True)).ravel()
        offsets = np.arange(len(likelihoods) + 1) * likelihoods.shape[1]
        return {
            "vote": ragged_to_lists(votes, offsets),
            "declared_language": pa.array(declared_languages, pa.string()),
        }

    host = regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1)
    rows = pages.select(
        row_struct().dropFields("html").alias("row"), host.alias("host"), "html"
    )
    rows = with_computed_columns(
        rows,
        sanitize_text("html"),
        parse_and_score,
        "vote array<double>, declared_language string",
    )
    declared_index = coalesce(
        array_position(lit(model.languages), col("declared_language")), lit(0)
    )
    url_cols = {
        "suffix": substring_index("host", ".", -1),
        "domain": regexp_extract("host", _DOMAIN_PATTERN, 1),
    }
    return rows.drop("html").withColumns(
        url_cols | {"declared": declared_index.cast("int")}
    )


def _estimate_declaration_probs(votes: np.ndarray) -> np.ndarray:
    """Estimate P(declared | language), one row per declared language. Row 0 is neutral, for pages that have none."""
    num_languages = votes.shape[1]
    counts = votes[1:] + PRIOR_PAGES * (
        DECLARED_ACCURACY * np.eye(num_languages)
        + (1 - DECLARED_ACCURACY) / num_languages
    )
    return np.vstack([np.ones(num_languages), counts / counts.sum(axis=0)])


def _tld_prior(languages: list[str], global_prior: np.ndarray) -> Column:
    prior = lit(global_prior.tolist())
    for language, one_hot in zip(languages, np.eye(len(languages))):
        if language in TLDS_BY_LANGUAGE:
            country_prior = (
                SUFFIX_ACCURACY * one_hot + (1 - SUFFIX_ACCURACY) * global_prior
            )
            matches_tld = col("suffix").isin(TLDS_BY_LANGUAGE[language].split())
            prior = when(matches_tld, lit(country_prior.tolist())).otherwise(prior)
    return prior


def _normalize_probs(name: str) -> Column:
    return expr(
        f"aggregate({name}, 0D, (total, part) -> total + part, total -> transform({name}, p -> p / total))"
    )


def _most_likely_language(name: str, languages: list[str]) -> Column:
    return element_at(lit(languages), array_position(name, array_max(name)).cast("int"))
