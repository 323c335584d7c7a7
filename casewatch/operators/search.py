"""Search raw reports by brand or generic name, using the same matching rules as the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewatch.functions import documents, exprs
from casewatch.functions.text import has_phrase, words
from casewatch.operators.records import drug_name_lists
from casewatch.sources.scratch import materialize_lookup


def search_records(
    raw_df: DataFrame, targets_df: DataFrame, *, require_both: bool = False
) -> DataFrame:
    """Return one row per target and matching record: `target_id`, `record_id`, `by_brand`, `by_generic`.

    A name matches if it contains the term as a case-insensitive, whole-word phrase. Malformed fields never match,
    but the rest of the record is still searched. A single scan serves all targets: terms are equi-joined to
    records on their first word, so there is no limit on the number of targets.
    """
    terms_df = materialize_lookup(
        targets_df.selectExpr(
            "target_id",
            f"stack(2, true, {words('brand')}, false, {words('generic')}) AS (is_brand, term)",
        )
        .where("term != ''")
        .selectExpr("*", "split_part(term, ' ', 1) AS word")
    )
    matches_df = (
        documents.with_parsed_document(raw_df, "payload", documents.NUMBERS_AS_VALUES)
        .selectExpr("record_id", f"{drug_name_lists()} AS entries")
        .selectExpr(
            "record_id",
            f"stack(2, true, {_build_search_text('entries.brands')}, false, {_build_search_text('entries.generics')}) AS (is_brand, names)",
        )
        .selectExpr("*", "explode(array_distinct(split(names, ' '))) AS word")
        .join(terms_df, ["is_brand", "word"])
        .where(has_phrase("names", "term"))
        .groupBy("target_id", "record_id")
        .agg(
            *exprs(
                "bool_or(is_brand) AS by_brand", "bool_or(NOT is_brand) AS by_generic"
            )
        )
    )
    return matches_df.where("by_brand AND by_generic") if require_both else matches_df


def _build_search_text(name_lists: str) -> str:
    """Concatenate the words of all names, separating names with `|` so that a phrase cannot match across two."""
    return f"array_join(transform(array_distinct(flatten({name_lists})), name -> {words('name')}), ' | ')"
