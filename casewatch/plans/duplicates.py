"""Detect reports of the same event filed under different ids, which deduplication by id misses.

Reports that match on all compared fields are collapsed into one set before the search, so exact duplicates add
no comparisons. Each report's distinct names and terms are collected into arrays, which fit in a single row
because they came from a single source record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casewatch.codes import IS_SUSPECT
from casewatch.functions import exprs
from casewatch.operators.cohorts import (
    select_drug_names,
    deduplicate_patients,
    select_reaction_terms,
)
from casewatch.operators.graphs import connected_components
from casewatch.operators.overlap import find_connecting_pairs, find_overlapping_pairs
from casewatch.operators.pairing import tiled_join
from casewatch.operators.similarity import digest, find_similar_sets
from casewatch.sources.scratch import materialize_lookup, materialize
from casewatch.sources.tables import Source, Tables, open_tables

MAX_DAYS_APART = 7

# Thresholds for similar reports: minimum features (drugs and terms) per report and minimum Jaccard similarity.
MIN_FEATURES = 8
MIN_JACCARD = 0.8


def duplicate_case_pairs(
    spark: SparkSession, source: Source, max_days: int = MAX_DAYS_APART
) -> DataFrame:
    """Return all pairs of reports that are likely duplicates.

    Both reports have the same country, sex, age and set of suspect drugs, were first received within `max_days`
    of each other, and share at least half of their reaction terms.
    """
    cases = _build_case_profiles(open_tables(spark, source))
    unique_sets = _deduplicate_by_content(cases, "block", "day", "items")
    content_pairs = find_overlapping_pairs(unique_sets, max_days).selectExpr(
        "content_a",
        "content_b",
        "abs(day_a - day_b) AS days_apart",
        "jaccard AS reaction_overlap",
    )
    return _expand_to_report_pairs(
        content_pairs.union(
            unique_sets.where("copies > 1").selectExpr("content", "content", "0", "1D")
        ),
        cases,
    )


def duplicate_case_clusters(
    spark: SparkSession, source: Source, max_days: int = MAX_DAYS_APART
) -> DataFrame:
    """Cluster likely duplicates by connected component. The master record has the latest receipt date."""
    cases = _build_case_profiles(open_tables(spark, source))
    edges = find_connecting_pairs(
        _deduplicate_by_content(cases, "block", "day", "items"), max_days
    )
    components = connected_components(
        edges.selectExpr("content_a AS a", "content_b AS b")
    ).toDF("content", "component")
    members = materialize(
        cases.join(components, "content", "left").selectExpr(
            "report_id",
            "safety_report_id",
            "receipt_date",
            "coalesce(component, content) AS component",
        )
    )
    newest_first = "struct(receipt_date IS NULL, -unix_date(receipt_date), safety_report_id, report_id)"
    clusters = members.groupBy("component").agg(
        *exprs(
            "min(safety_report_id) AS cluster_id",
            "count(*) AS cluster_size",
            f"min_by(report_id, {newest_first}) AS master",
        )
    )
    return members.join(
        materialize_lookup(clusters.where("cluster_size > 1")), "component"
    ).selectExpr(
        "safety_report_id",
        "cluster_id",
        "cluster_size",
        "report_id = master AS is_master",
    )


def similar_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of reports with near-identical drugs and reactions, regardless of demographics.

    Only reports with at least `MIN_FEATURES` features are compared. Exact matches are always found, and any other
    qualifying pair with probability above 99.6%. The returned similarity is exact.
    """
    tables = open_tables(spark, source)
    drug_features = select_drug_names(tables.drugs).selectExpr(
        "report_id", "concat('drug:', generic_name) AS feature"
    )
    term_features = select_reaction_terms(tables.reactions).selectExpr(
        "report_id", "concat('term:', reaction_term)"
    )
    eligible_reports = materialize(
        _collect_set_per_report(drug_features.union(term_features), "feature", "items")
        .where(f"size(items) >= {MIN_FEATURES}")
        .join(tables.reports, "report_id")
        .selectExpr(
            "report_id", "safety_report_id", "items", f"{digest('items')} AS content"
        )
    )
    unique_sets = _deduplicate_by_content(eligible_reports, "items")
    content_pairs = find_similar_sets(unique_sets, MIN_JACCARD).select(
        "content_a", "content_b", "jaccard"
    )
    return _expand_to_report_pairs(
        content_pairs.union(
            unique_sets.where("copies > 1").selectExpr("content", "content", "1D")
        ),
        eligible_reports,
    )


def _build_case_profiles(tables: Tables) -> DataFrame:
    """Return the blocking key (`block`), `day` and reaction terms of each report that has all compared fields.

    The blocking key hashes the fields that must match exactly. Most reports are in singleton blocks and cannot
    have a duplicate, so they are filtered out before the search.
    """
    patients = deduplicate_patients(tables.patients).where(
        "sex IS NOT NULL AND age_years IS NOT NULL"
    )
    profiles = materialize(
        tables.reports.where(
            "reporter_country IS NOT NULL AND receive_date IS NOT NULL"
        )
        .join(patients, "report_id")
        .join(
            _collect_set_per_report(
                select_drug_names(tables.drugs, IS_SUSPECT), "generic_name", "names"
            ),
            "report_id",
        )
        .join(
            _collect_set_per_report(
                select_reaction_terms(tables.reactions), "reaction_term", "items"
            ),
            "report_id",
        )
        .selectExpr(
            "report_id",
            "safety_report_id",
            "receipt_date",
            "items",
            "unix_date(receive_date) AS day",
            f"{digest('reporter_country', 'sex', 'age_years', 'names')} AS block",
        )
    )
    candidate_blocks = materialize_lookup(
        profiles.groupBy("block").count().where("count > 1")
    )
    candidates = profiles.join(candidate_blocks, "block", "left_semi")
    return materialize(
        candidates.selectExpr("*", f"{digest('block', 'day', 'items')} AS content")
    )


def _collect_set_per_report(
    df: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    return df.groupBy("report_id").agg(
        expr(f"sort_array(collect_set({input_col})) AS {output_col}")
    )


def _deduplicate_by_content(profiles: DataFrame, *compared_cols: str) -> DataFrame:
    """Return one row per `content`, the hash of the compared columns."""
    return materialize(
        profiles.groupBy("content", *compared_cols).agg(
            *exprs("min(report_id) AS set_id", "count(*) AS copies")
        )
    )


def _expand_to_report_pairs(content_pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Expand pairs of content hashes, including self-pairs, into all of their report pairs (`id_a`, `id_b`)."""
    pairs = materialize(content_pairs)
    reports = profiles.select("content", "report_id", "safety_report_id")
    for side in "ab":
        pairs = tiled_join(
            pairs,
            reports.toDF(f"content_{side}", f"report_{side}", f"id_{side}"),
            [f"content_{side}"],
        )
    return pairs.where("content_a != content_b OR report_a < report_b").selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        *content_pairs.drop("content_a", "content_b").columns,
    )
