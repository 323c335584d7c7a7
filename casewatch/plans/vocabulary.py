"""Vocabulary normalization: watchlist match audits, misspelt drug names, synonyms and reaction term variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casewatch.functions import documents, exprs
from casewatch.functions.text import has_phrase, normalize_name, words
from casewatch.operators.graphs import connected_components
from casewatch.operators.matching import match_watchlist
from casewatch.operators.records import (
    IS_WELL_FORMED,
    drug_name_lists,
    validate_records,
)
from casewatch.operators.similarity import fuzzy_match_names
from casewatch.sources.scratch import materialize_lookup, materialize
from casewatch.sources.tables import Source, open_tables, ensure_min_partitions


def watchlist_name_matches(spark: SparkSession, source: Source) -> DataFrame:
    """List the generic names of the rows each slug matches, to validate a watchlist before relying on its metrics.

    Slugs match as substrings. `inside_word_rows` counts the rows in which the slug is only part of a longer
    word, which usually indicates a false positive match on a different drug.
    """
    tables = open_tables(spark, source)
    is_whole_word = " OR ".join(
        has_phrase(words(column), words("slug"))
        for column in ("generic_name", "medicinal_product")
    )
    return (
        match_watchlist(tables.drugs, tables.watchlist)
        .groupBy("slug", "generic_name", "report_id")
        .agg(
            *exprs(
                "count(*) AS drug_rows",
                f"count_if(({is_whole_word}) IS NOT TRUE) AS inside_word_rows",
            )
        )
        .join(tables.reports, "report_id", "left_semi")
        .groupBy("slug", "generic_name")
        .agg(
            *exprs(
                "sum(drug_rows) AS drug_rows",
                "count(*) AS report_count",
                "sum(inside_word_rows) AS inside_word_rows",
            )
        )
    )


def reaction_term_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find reaction terms that differ from their most frequent spelling only in case or whitespace.

    Terms are counted without normalization, so each variant lowers the canonical spelling's count in every ranking.
    """
    term_counts = (
        open_tables(spark, source)
        .reactions.groupBy("reaction_term")
        .agg(expr("count(*) AS reaction_rows"))
        .selectExpr("*", f"{normalize_name('reaction_term')} AS tidied")
    )
    term_counts = materialize(term_counts).where("tidied != ''")
    canonical_terms = term_counts.groupBy("tidied").agg(
        expr(
            "min_by(reaction_term, struct(-reaction_rows, reaction_term)) AS usual_term"
        ),
        expr("max(reaction_rows) AS usual_rows"),
    )
    return (
        term_counts.join(canonical_terms, "tidied")
        .where("reaction_term != usual_term")
        .drop("tidied")
    )


def resolve_misspelt_drugs(
    spark: SparkSession, source: Source, min_length: int = 6
) -> DataFrame:
    """Suggest the nearest known name within an edit distance of 2, if any, for each name the source did not identify.

    A name is known if any of its rows has a manufacturer. Ties go to the known name with the most rows. Names
    shorter than `min_length` are skipped, since they would match almost anything within two edits.
    """
    names = materialize(
        open_tables(spark, source)
        .drugs.where("generic_name IS NOT NULL")
        .groupBy(expr("generic_name AS name"))
        .agg(
            *exprs("count(*) AS drug_rows", "count(manufacturer_name) > 0 AS is_known")
        )
    )
    unknown_names = names.where(f"NOT is_known AND length(name) >= {min_length:d}")
    known_names = names.where("is_known").selectExpr(
        "name AS known", "drug_rows AS known_rows"
    )
    best_matches = (
        fuzzy_match_names(ensure_min_partitions(unknown_names, "name"), known_names)
        .join(known_names, "known")
        .groupBy("name")
        .agg(expr("min(struct(distance, -known_rows, known)) AS nearest"))
    )
    return unknown_names.join(best_matches, "name", "left").selectExpr(
        "name AS generic_name",
        "drug_rows",
        "nearest.known AS suggested_name",
        "nearest.distance AS distance",
    )


def drug_synonym_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group brand and generic names linked, directly or transitively, by appearing in the same raw drug entry.

    The groups provide alternate search terms for top-up loads. Each is named after its alphabetically first member.
    """
    names_expr = f"transform(concat(entry.brands, entry.generics), name -> nullif({normalize_name('name')}, ''))"
    # Linking each name to its entry's minimum name gives the same connected components as linking every pair.
    edges = materialize(
        validate_records(
            open_tables(spark, source).raw_reports, documents.NUMBERS_AS_VALUES
        )
        .where(IS_WELL_FORMED)
        .selectExpr(f"explode({drug_name_lists()}) AS entry")
        .distinct()
        .selectExpr(
            f"array_min({names_expr}) AS a",
            f"explode(array_compact({names_expr})) AS b",
        )
    )
    members = materialize(
        edges.selectExpr("b AS node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr("node AS name", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        *exprs("min(name) AS group_name", "count(*) AS group_size")
    )
    return members.join(materialize_lookup(groups), "component").drop("component")
