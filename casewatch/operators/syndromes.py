"""Detect syndromes: overlapping groups of reaction terms that are reported together.

Terms that co-occur far more often than expected by chance are connected by an edge. The communities of this graph
form the syndrome cores, so the data determines the number of syndromes. A term belongs to every syndrome it has
edges into, in proportion to their weight. Individual reports have too few terms for a topic model to work well;
counting co-occurrences across all reports avoids that problem and needs no fixed vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casewatch.operators.communities import find_communities
from casewatch.operators.pairing import (
    repartition_by_report,
    generate_pairs_within_groups,
    estimate_num_partitions,
)
from casewatch.sources.scratch import materialize_lookup, materialize

# Two terms get an edge if they co-occur in at least this many reports, at least twice as often as expected by
# chance, and the excess is significant: a Poisson deviance of 10.8 corresponds to p = 0.001.
MIN_SHARED_REPORTS = 3
MIN_DEVIANCE = 10.8

# Set above 1 so that a term shared by two syndromes doesn't merge them.
RESOLUTION = 2.0


def compute_term_shares(
    report_terms_df: DataFrame, min_share: float = 0.0, min_gain: float = 0.0
) -> DataFrame:
    """Compute `reaction_term`, `syndrome` and `share` from a materialized table of distinct `report_id` and `reaction_term`.

    A syndrome is named after its most strongly connected term. Terms with no edges belong to the null syndrome.
    Memberships outside a term's core are dropped if they account for less than `min_share` of its edge weight.
    """
    term_counts_df = materialize_lookup(
        report_terms_df.groupBy("reaction_term").count()
    )
    edges_df = materialize(_build_term_edges(report_terms_df, term_counts_df))
    communities_df = find_communities(edges_df, RESOLUTION, min_gain)
    memberships_df = (
        edges_df.selectExpr("weight", "stack(2, a, b, b, a) AS (reaction_term, node)")
        .join(communities_df.selectExpr("node", "community AS syndrome"), "node")
        .groupBy("reaction_term", "syndrome")
        .agg(expr("sum(weight) AS weight"))
        .join(
            communities_df.selectExpr(
                "node AS reaction_term", "community AS core", "strength"
            ),
            "reaction_term",
        )
        .where(f"syndrome = core OR weight >= {min_share!r}D * strength")
        .selectExpr(
            "reaction_term",
            "syndrome",
            "weight / sum(weight) OVER (PARTITION BY reaction_term) AS share",
        )
    )
    shares_df = term_counts_df.join(memberships_df, "reaction_term", "left")
    return materialize_lookup(
        shares_df.selectExpr(
            "reaction_term", "syndrome", "coalesce(share, 1D) AS share"
        )
    )


def compute_report_shares(
    report_terms_df: DataFrame, term_shares_df: DataFrame
) -> DataFrame:
    """Return `report_id`, `syndrome` and `share`, averaging the `compute_term_shares` output over each report's terms.

    A term maps to many syndromes, so rows are repartitioned by report before the join fans them out.
    """
    num_partitions = estimate_num_partitions(
        report_terms_df.sparkSession,
        report_terms_df.join(term_shares_df, "reaction_term").count(),
    )
    return (
        repartition_by_report(report_terms_df, num_partitions)
        .join(term_shares_df, "reaction_term")
        .groupBy("report_id", "syndrome")
        .agg(expr("sum(share) AS terms"))
        .selectExpr(
            "report_id",
            "syndrome",
            "terms / sum(terms) OVER (PARTITION BY report_id) AS share",
        )
    )


def _build_term_edges(
    report_terms_df: DataFrame, term_counts_df: DataFrame
) -> DataFrame:
    """Build edges between terms `a` and `b`, with observed minus expected co-occurrences as the `weight`."""
    frequent_terms_df = report_terms_df.join(
        term_counts_df.where(f"count >= {MIN_SHARED_REPORTS}"), "reaction_term"
    )
    return (
        generate_pairs_within_groups(
            frequent_terms_df.selectExpr(
                "report_id", "reaction_term AS term", "count AS reports"
            ),
            ["report_id"],
            "term",
        )
        .groupBy("term_a", "term_b", "reports_a", "reports_b")
        .agg(expr("count(*) AS n"))
        .withColumn(
            "reports", report_terms_df.selectExpr("count(DISTINCT report_id)").scalar()
        )
        .selectExpr(
            "term_a AS a",
            "term_b AS b",
            "n",
            "1D * reports_a * reports_b / reports AS expected",
        )
        .where(f"n >= greatest({MIN_SHARED_REPORTS}, 2 * expected)")
        .where(f"2 * (n * ln(n / expected) - n + expected) >= {MIN_DEVIANCE}")
        .selectExpr("a", "b", "ceil(n - expected) AS weight")
    )
