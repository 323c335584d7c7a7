"""Co-medication graph jobs. Each edge runs from a suspect drug to a concomitant drug in the same report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casewatch.codes import IS_CONCOMITANT, IS_SUSPECT
from casewatch.functions import exprs
from casewatch.operators import graphs
from casewatch.operators.cohorts import select_drug_names, get_suspect_reports
from casewatch.operators.communities import find_communities
from casewatch.operators.itemsets import find_frequent_itemsets
from casewatch.operators.pairing import pair_in_reports
from casewatch.operators.panels import TOP_COMEDICATIONS
from casewatch.operators.ranking import top_n_per_group
from casewatch.plans.dashboard import top_comedications
from casewatch.sources.scratch import materialize_lookup, materialize
from casewatch.sources.tables import Source, open_tables


def comedication_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each edge with its distinct and serious report counts and its share of the suspect drug's reports."""
    tables = open_tables(spark, source)
    return _build_edges_with_totals(tables.reports, tables.drugs).selectExpr(
        "suspect_drug",
        "co_drug",
        "co_occurrences",
        "serious_count",
        "co_occurrences / all_reports AS share",
    )


def comedication_risk(
    spark: SparkSession, source: Source, min_reports: int = 5
) -> DataFrame:
    """Compute the risk ratio of serious reports for each suspect drug with versus without a co-medication.

    Reports with a null `serious` flag are excluded.
    """
    tables = open_tables(spark, source)
    return (
        _build_edges_with_totals(
            tables.reports.where("serious IS NOT NULL"), tables.drugs
        )
        .where(f"suspect_drug != co_drug AND co_occurrences >= {min_reports:d}")
        .selectExpr(
            "suspect_drug",
            "co_drug",
            "co_occurrences AS with_reports",
            "serious_count AS with_serious",
            "all_reports - co_occurrences AS without_reports",
            "all_serious - serious_count AS without_serious",
        )
        .selectExpr(
            "*",
            "try_divide(with_serious / with_reports, try_divide(without_serious, without_reports)) AS risk_ratio",
        )
    )


def comedication_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each drug's PageRank centrality, with edges weighted by report count. Scores sum to 1."""
    tables = open_tables(spark, source)
    edges = _build_edges(tables.reports, tables.drugs).where("suspect_drug != co_drug")
    ranked = graphs.page_rank(
        edges.selectExpr(
            "suspect_drug AS source", "co_drug AS target", "co_occurrences AS weight"
        )
    )
    return ranked.withColumnRenamed("node", "generic_name")


def comedication_neighborhood(
    spark: SparkSession, source: Source, links: int = TOP_COMEDICATIONS
) -> DataFrame:
    """Return the drugs reachable from each watchlist drug via top co-medication edges, with the minimum `hops`."""
    tables = open_tables(spark, source)
    top_edges = top_n_per_group(
        _build_edges(tables.reports, tables.drugs),
        "suspect_drug",
        "co_occurrences DESC, co_drug",
        links,
    )
    reachable = graphs.find_reachable_nodes(
        top_comedications(spark, tables, links).selectExpr(
            "slug AS origin", "co_drug AS node"
        ),
        materialize_lookup(
            top_edges.selectExpr("suspect_drug AS source", "co_drug AS target")
        ),
    )
    return reachable.selectExpr(
        "origin AS slug", "node AS generic_name", "steps + 1 AS hops"
    )


def comedication_communities(
    spark: SparkSession, source: Source, min_gain: float = 0.0
) -> DataFrame:
    """Detect communities of drugs commonly taken together, treating the graph as undirected.

    Returns one row per drug with an edge to another drug: its `community` (named after the highest-weight member),
    the community size, the drug's total edge `weight`, and the share of that weight within the community.
    Optimization continues while a move improves modularity by more than `min_gain`.
    """
    tables = open_tables(spark, source)
    edges = _build_edges(tables.reports, tables.drugs).selectExpr(
        "suspect_drug AS a", "co_drug AS b", "co_occurrences AS weight"
    )
    members = find_communities(edges, min_gain=min_gain)
    sizes = materialize_lookup(
        members.groupBy("community").agg(expr("count(*) AS community_size"))
    )
    return members.join(sizes, "community").selectExpr(
        "node AS generic_name",
        "community",
        "community_size",
        "strength AS weight",
        "inside / strength AS inside_share",
    )


def frequent_regimens(
    spark: SparkSession,
    source: Source,
    max_drugs: int = 4,
    min_reports: int = 5,
    one_in: int = 5000,
) -> DataFrame:
    """Find itemsets of two or more drugs, in any role, with at least `min_reports` reports and `1 / one_in` support.

    `lift` is the ratio of an itemset's observed frequency to that expected if its drugs were taken independently.
    """
    tables = open_tables(spark, source)
    drug_names = (
        select_drug_names(tables.drugs)
        .distinct()
        .join(tables.reports, "report_id", "left_semi")
    )
    basket_items = materialize(drug_names.toDF("basket", "item"))
    basket_count = basket_items.select("basket").distinct().count()
    return find_frequent_itemsets(
        basket_items, max(min_reports, -(-basket_count // one_in)), max_drugs
    ).selectExpr(
        "items AS generic_names",
        "size(items) AS drug_count",
        "count AS report_count",
        f"count * pow({basket_count}, size(items) - 1) / count_product AS lift",
    )


def _build_edges(reports: DataFrame, drugs: DataFrame) -> DataFrame:
    suspects = select_drug_names(drugs, IS_SUSPECT, "suspect_drug")
    concomitants = select_drug_names(drugs, IS_CONCOMITANT, "co_drug")
    return (
        pair_in_reports(reports, suspects, concomitants, repeats="drop")
        .groupBy("suspect_drug", "co_drug")
        .agg(*exprs("count(*) AS co_occurrences", "count_if(serious) AS serious_count"))
    )


def _build_edges_with_totals(reports: DataFrame, drugs: DataFrame) -> DataFrame:
    totals = (
        get_suspect_reports(reports, drugs)
        .groupBy(expr("generic_name AS suspect_drug"))
        .agg(*exprs("count(*) AS all_reports", "count_if(serious) AS all_serious"))
    )
    return _build_edges(reports, drugs).join(totals, "suspect_drug")
