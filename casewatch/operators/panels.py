"""Per-drug dashboard metrics and time series, computed for all watchlist drugs at once.

Each panel takes a cohort (see `cohorts`), so a page with several panels matches the drug rows only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from casewatch.codes import IS_CONCOMITANT
from casewatch.functions import exprs
from casewatch.functions.arithmetic import percent
from casewatch.functions.text import (
    DASH,
    extract_label_class,
    extract_label_name,
    title_case,
)
from casewatch.operators import cohorts
from casewatch.operators.cohorts import (
    KPI_AGGREGATES,
    select_drug_names,
    join_watchlist_kpis,
    select_reaction_terms,
)
from casewatch.operators.ranking import top_n_overall, top_n_per_group
from casewatch.sources.scratch import materialize_lookup

# Number of entries shown in each dashboard list.
TOP_REACTIONS = 15
TOP_COMEDICATIONS = 12
TOP_DRUGS = 5

_LABEL_EXPR = "coalesce(label, slug)"


def materialize_cohort(
    watchlist: DataFrame, reports: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Materialize the cohort for reuse across panels or for one-to-many joins with child tables."""
    columns = (
        "slug",
        "report_id",
        "suspect_rows",
        "receipt_date",
        "serious",
        "serious_death",
    )
    return materialize_lookup(
        cohorts.build_cohort(watchlist, reports, drugs).select(*columns)
    )


def kpis(cohort: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the watchlist with each drug's KPIs. Reports are counted regardless of the drug's role in them."""
    return join_watchlist_kpis(
        cohort.groupBy("slug").agg(*exprs(*KPI_AGGREGATES)), watchlist
    )


def top_reactions(
    cohort: DataFrame, reactions: DataFrame, limit: int = TOP_REACTIONS
) -> DataFrame:
    """Return each drug's top reactions: `slug`, `rank`, `reaction_term` and `n` (suspect-reaction row pairs)."""
    return rank_reactions(
        _filter_suspect_reports(cohort).join(
            select_reaction_terms(reactions), "report_id"
        ),
        limit,
    )


def rank_reactions(weighted_terms: DataFrame, limit: int) -> DataFrame:
    """Return the top `reaction_term` values per `slug`, ranked by the sum of `suspect_rows`."""
    counts = weighted_terms.groupBy("slug", "reaction_term").agg(
        expr("sum(suspect_rows) AS n")
    )
    return top_n_per_group(counts, "slug", "n DESC, reaction_term", limit).select(
        "slug", "rank", "reaction_term", "n"
    )


def top_comedications(
    cohort: DataFrame, drugs: DataFrame, limit: int = TOP_COMEDICATIONS
) -> DataFrame:
    """Return each drug's top comedications: `slug`, `rank`, `co_drug` and `co_occurrences` (distinct reports)."""
    counts = (
        _filter_suspect_reports(cohort)
        .join(select_drug_names(drugs, IS_CONCOMITANT, "co_drug"), "report_id")
        .distinct()
        .groupBy("slug", "co_drug")
        .agg(expr("count(*) AS co_occurrences"))
    )
    ranked = top_n_per_group(counts, "slug", "co_occurrences DESC, co_drug", limit)
    return ranked.select("slug", "rank", "co_drug", "co_occurrences")


def timeline(cohort: DataFrame) -> DataFrame:
    """Count suspect rows (`n`) per `slug` and `quarter`. Quarters with no suspect rows are omitted."""
    return (
        cohort.where("suspect_rows > 0 AND receipt_date IS NOT NULL")
        .groupBy("slug", expr("trunc(receipt_date, 'quarter') AS quarter"))
        .agg(expr("sum(suspect_rows) AS n"))
    )


def count_by_sex(cohort: DataFrame, patients: DataFrame) -> DataFrame:
    """Count suspect rows (`n`) per `slug` and `sex`. Null and `unknown` are separate groups, both labeled `unknown`."""
    return (
        _filter_suspect_reports(cohort)
        .join(patients, "report_id")
        .groupBy("slug", "sex")
        .agg(expr("sum(suspect_rows) AS n"))
        .fillna("unknown", ["sex"])
    )


def build_summary_cards(
    drug_kpis: DataFrame, top_reaction_per_drug: DataFrame
) -> DataFrame:
    """Build one summary card per drug, including its `ord`, from `kpis` and its first row in `top_reactions`."""
    return drug_kpis.join(top_reaction_per_drug, "slug", "left").selectExpr(
        "ord",
        "slug",
        f"{extract_label_name(_LABEL_EXPR)} AS name",
        f"{extract_label_class(_LABEL_EXPR)} AS drug_class",
        "total_reports",
        "coalesce(pct_serious, 0D) AS pct_serious",
        "death_reports AS deaths",
        f"coalesce({title_case('reaction_term')}, {DASH}) AS top_reaction",
    )


def top_reported_drugs(drug_kpis: DataFrame, limit: int = TOP_DRUGS) -> DataFrame:
    """Return the top drugs in `kpis`: `rank`, `drug`, `count` and `pct` of the max count. Ties keep watchlist order."""
    return (
        top_n_overall(drug_kpis, [desc("total_reports"), "ord"], limit)
        .selectExpr("*", "max(total_reports) OVER () AS leader")
        .selectExpr(
            "rank",
            f"{extract_label_name(_LABEL_EXPR)} AS drug",
            "total_reports AS count",
            f"coalesce({percent('total_reports', 'leader', 1, half_even=True)}, 0D) AS pct",
        )
    )


def _filter_suspect_reports(cohort: DataFrame) -> DataFrame:
    return cohort.where("suspect_rows > 0").select("slug", "report_id", "suspect_rows")
