"""Match drug names against search terms by substring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casewatch.sources.scratch import materialize_lookup

# Maximum length of the term prefix used as the join key.
PREFIX_LENGTH = 4

_LOWERCASE_NAME_EXPRS = (
    "lower(generic_name) AS generic_text",
    "lower(medicinal_product) AS product_text",
)


def match_watchlist(drugs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each drug row once per watchlist `slug` that it matches."""
    return match_terms(drugs, watchlist.selectExpr("slug", "lower(slug) AS term")).drop(
        "term"
    )


def match_terms(drugs: DataFrame, terms: DataFrame) -> DataFrame:
    """Join drug rows to the rows of `terms` whose lowercase `term` occurs in their generic or product name.

    Terms are literal substrings, not patterns, and may match inside a word. A row with the term in both names
    matches once. Names are highly repetitive, so only distinct name pairs are searched and the matches are joined
    back. A stream is unbounded, so its distinct names are never fully known and its rows are matched directly.
    """
    if drugs.isStreaming:
        return _join_on_substring(drugs, terms)
    matches = _join_on_substring(
        drugs.select("generic_name", "medicinal_product").distinct(), terms
    )
    matches = materialize_lookup(
        matches.withColumnsRenamed(
            {"generic_name": "found_name", "medicinal_product": "found_product"}
        )
    )
    join_condition = expr(
        "generic_name <=> found_name AND medicinal_product <=> found_product"
    )
    return drugs.join(matches, join_condition).drop("found_name", "found_product")


def _join_on_substring(names: DataFrame, terms: DataFrame) -> DataFrame:
    """Equi-join name n-grams to term prefixes, then check the full term. Scales to any number of terms."""
    terms_with_prefix = terms.selectExpr("*", f"left(term, {PREFIX_LENGTH}) AS anchor")
    prefix_lengths = terms_with_prefix.selectExpr(
        "collect_set(length(anchor))"
    ).first()[0] or [PREFIX_LENGTH]
    text_expr = "concat_ws(' ', generic_text, product_text)"
    ngram_exprs = ", ".join(
        f"regexp_extract_all({text_expr}, '(?s)(?=(.{{{length}}}))')"
        for length in prefix_lengths
    )
    return (
        names.selectExpr("*", *_LOWERCASE_NAME_EXPRS)
        .selectExpr("*", f"explode(array_distinct(concat({ngram_exprs}))) AS anchor")
        .join(terms_with_prefix.distinct(), "anchor")
        .where("contains(generic_text, term) OR contains(product_text, term)")
        .drop("anchor", "generic_text", "product_text")
    )
