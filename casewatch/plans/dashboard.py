"""Safety dashboard jobs, one per metric, ranking or time series.

A drug row matches a watchlist drug if its generic or product name contains the slug (case-insensitive). Orphaned
child rows are ignored, and ranking ties are broken by name in ascending order. Per-drug jobs cover the whole
watchlist, or a single drug when `slug` is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, unix_date

from casewatch.codes import IS_SUSPECT
from casewatch.functions import exprs
from casewatch.functions.arithmetic import percent
from casewatch.functions.text import DASH, title_case
from casewatch.operators import panels
from casewatch.operators.admission import (
    RECORD_KEY,
    deduplicate_across_batches,
    deduplicate_within_batch,
)
from casewatch.operators.cohorts import (
    KPI_COLUMNS,
    KPI_COUNTS,
    PCT_SERIOUS,
    build_cohort,
    select_reaction_terms,
    build_suspect_cohort,
)
from casewatch.operators.matching import match_watchlist
from casewatch.operators.pairing import pair_in_reports
from casewatch.operators.ranking import top_n_overall, top_n_per_group
from casewatch.operators.records import SUSPECT_NAMES, clean_well_formed_records
from casewatch.sources.scratch import materialize_lookup, materialize
from casewatch.sources.tables import Source, open_tables

# Default row limits for the store-wide lists.
TOP_TERMS = 10
RECENT_PAIRS = 8


def kpis_overall(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the total, serious and fatal counts of reports with drugs, plus the count of all reports."""
    tables = open_tables(spark, source)
    reports_with_drugs = tables.drugs.selectExpr(
        "report_id", "true AS has_drugs"
    ).distinct()
    count_exprs = (
        f"{expr} FILTER (WHERE has_drugs) AS {name}"
        for name, expr in KPI_COUNTS.items()
    )
    return (
        tables.reports.join(reports_with_drugs, "report_id", "left")
        .selectExpr(*count_exprs, "count(*) AS all_reports")
        .selectExpr(*KPI_COUNTS, PCT_SERIOUS, "all_reports")
    )


def kpis_by_drug(
    spark: SparkSession, source: Source, slug: str | None = None
) -> DataFrame:
    """Return report, serious and death counts and the serious percentage for each watchlist drug, in any role."""
    tables = open_tables(spark, source, slug)
    cohort = build_cohort(tables.watchlist, tables.reports, tables.drugs)
    return panels.kpis(cohort, tables.watchlist).select("slug", *KPI_COLUMNS)


def watchlist_cohort(
    spark: SparkSession, source: Source, slug: str | None = None
) -> DataFrame:
    """Return each report that mentions a watchlist drug, with the number of matching rows per role."""
    tables = open_tables(spark, source, slug)
    return build_cohort(tables.watchlist, tables.reports, tables.drugs).select(
        "slug",
        "safety_report_id",
        "matching_rows",
        "suspect_rows",
        "concomitant_rows",
        "interacting_rows",
    )


def report_counts_by_generic(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct reports and serious reports per suspect generic name (including null), most reported first."""
    tables = open_tables(spark, source)
    return (
        tables.drugs.where(IS_SUSPECT)
        .select("report_id", "generic_name")
        .distinct()
        .join(tables.reports, "report_id")
        .groupBy("generic_name")
        .agg(*exprs("count(*) AS report_count", "count_if(serious) AS serious_count"))
        .orderBy(desc("report_count"), "generic_name")
    )


def top_reactions_by_drug(
    spark: SparkSession,
    source: Source,
    limit: int = panels.TOP_REACTIONS,
    slug: str | None = None,
) -> DataFrame:
    """Return the top reactions per suspect watchlist drug. Duplicate drug and term rows multiply the counts."""
    tables = open_tables(spark, source, slug)
    suspect_cohort = panels.materialize_cohort(
        tables.watchlist, tables.reports, tables.drugs.where(IS_SUSPECT)
    )
    return panels.top_reactions(suspect_cohort, tables.reactions, limit)


def top_comedications(
    spark: SparkSession,
    source: Source,
    limit: int = panels.TOP_COMEDICATIONS,
    slug: str | None = None,
) -> DataFrame:
    """Return the top co-medications by report count per suspect watchlist drug. A drug can pair with itself."""
    tables = open_tables(spark, source, slug)
    suspect_cohort = panels.materialize_cohort(
        tables.watchlist, tables.reports, tables.drugs.where(IS_SUSPECT)
    )
    return panels.top_comedications(suspect_cohort, tables.drugs, limit)


def quarterly_timeline(
    spark: SparkSession, source: Source, slug: str | None = None
) -> DataFrame:
    """Count each watchlist drug's suspect rows by calendar quarter of the report's latest receipt date."""
    tables = open_tables(spark, source, slug)
    return panels.timeline(
        build_suspect_cohort(tables.watchlist, tables.reports, tables.drugs)
    )


def sex_distribution(
    spark: SparkSession, source: Source, slug: str | None = None
) -> DataFrame:
    """Count each watchlist drug's suspect rows by patient sex. `unknown` can appear twice: explicit and missing."""
    tables = open_tables(spark, source, slug)
    suspect_cohort = panels.materialize_cohort(
        tables.watchlist, tables.reports, tables.drugs.where(IS_SUSPECT)
    )
    return panels.count_by_sex(suspect_cohort, tables.patients)


def drug_summary(
    spark: SparkSession, source: Source, slug: str | None = None
) -> DataFrame:
    """Build a summary card per watchlist drug: names, report count, serious percentage, deaths and top reaction."""
    tables = open_tables(spark, source, slug)
    cohort = panels.materialize_cohort(tables.watchlist, tables.reports, tables.drugs)
    top_reaction = panels.top_reactions(cohort, tables.reactions, limit=1)
    return panels.build_summary_cards(
        panels.kpis(cohort, tables.watchlist), top_reaction
    ).drop("ord")


def top_drugs(
    spark: SparkSession, source: Source, limit: int = panels.TOP_DRUGS
) -> DataFrame:
    """Return the most reported watchlist drugs, with each report count as a percentage of the highest."""
    tables = open_tables(spark, source)
    cohort = build_cohort(tables.watchlist, tables.reports, tables.drugs)
    return panels.top_reported_drugs(panels.kpis(cohort, tables.watchlist), limit)


def top_reactions_overall(
    spark: SparkSession, source: Source, limit: int = TOP_TERMS
) -> DataFrame:
    """Return the most common reactions across all suspect drugs, with each count as a percentage of all reports.

    A reaction is counted once per suspect row in its report, so the percentage can exceed 100.
    """
    tables = open_tables(spark, source)
    weights = (
        tables.drugs.where(IS_SUSPECT)
        .groupBy("report_id")
        .agg(F.expr("count(*) AS suspect_rows"))
    )
    counts = (
        select_reaction_terms(tables.reactions)
        .groupBy("report_id", "reaction_term")
        .agg(F.expr("count(*) AS term_rows"))
        .join(weights.join(tables.reports, "report_id", "left_semi"), "report_id")
        .groupBy("reaction_term")
        .agg(F.expr("sum(suspect_rows * term_rows) AS count"))
    )
    return (
        top_n_overall(counts, [desc("count"), "reaction_term"], limit)
        .withColumn("all_reports", tables.reports.selectExpr("count(*)").scalar())
        .selectExpr(
            "rank",
            f"{title_case('reaction_term')} AS reaction",
            "count",
            f"{percent('count', 'all_reports', 2, half_even=True)} AS pct",
        )
    )


def reaction_heatmap(
    spark: SparkSession, source: Source, terms: int = TOP_TERMS
) -> DataFrame:
    """Count co-occurrences of each suspect generic name (including null) with the store's top terms by row count."""
    tables = open_tables(spark, source)
    reactions = select_reaction_terms(tables.reactions)
    top_terms = (
        reactions.groupBy("reaction_term")
        .count()
        .orderBy(desc("count"), "reaction_term")
        .take(terms)
    )
    pairs = pair_in_reports(
        tables.reports,
        tables.drugs.where(IS_SUSPECT).select("report_id", "generic_name"),
        reactions.where(
            col("reaction_term").isin([row.reaction_term for row in top_terms])
        ),
        repeats="count",
    )
    return pairs.groupBy("generic_name", "reaction_term").agg(F.expr("sum(pairs) AS n"))


def recent_reports(
    spark: SparkSession, source: Source, limit: int = RECENT_PAIRS
) -> DataFrame:
    """Return the latest (suspect product, reaction) pairs. All of them may come from a single report.

    The top k pairs can only come from the first k drugs and reactions of the latest k reports that have a pair,
    so only those rows are joined. The search starts with the most recent dates and widens as needed.
    """
    tables = open_tables(spark, source)
    drugs = tables.drugs.where(f"{IS_SUSPECT} AND medicinal_product IS NOT NULL")
    reactions = tables.reactions.where("reaction_term IS NOT NULL")
    newest_first = [desc("receipt_date"), "safety_report_id"]
    latest_reports = []
    for period_reports in _iter_expanding_periods(tables.reports, 16 * limit):
        period_drugs, period_reactions = (
            df.join(period_reports, "report_id", "left_semi")
            for df in (drugs, reactions)
        )
        latest_reports = (
            period_reports.join(
                period_drugs.groupBy("report_id").agg(
                    F.expr("min(drug_id) AS first_drug_id")
                ),
                "report_id",
            )
            .join(period_reactions.select("report_id").distinct(), "report_id")
            .orderBy(*newest_first, "first_drug_id")
            .select("report_id")
            .take(limit)
        )
        if len(latest_reports) == limit:
            break
    is_latest = col("report_id").isin([row.report_id for row in latest_reports])
    pairs = (
        tables.reports.where(is_latest)
        .join(
            top_n_per_group(drugs.where(is_latest), "report_id", "drug_id", limit).drop(
                "rank"
            ),
            "report_id",
        )
        .join(
            top_n_per_group(
                reactions.where(is_latest), "report_id", "reaction_id", limit
            ).drop("rank"),
            "report_id",
        )
    )
    return top_n_overall(
        pairs, [*newest_first, "drug_id", "reaction_id"], limit
    ).selectExpr(
        "rank",
        f"IF(medicinal_product = '', {DASH}, {title_case('medicinal_product')}) AS drug",
        f"IF(reaction_term = '', {DASH}, {title_case('reaction_term')}) AS reaction",
        "CAST(receipt_date AS string) AS date",
        "serious IS TRUE AS serious",
        "serious_death IS TRUE AS fatal",
        "CAST(NULL AS string) AS outcome",
    )


def raw_to_top_reactions(
    spark: SparkSession, source: Source, limit: int = panels.TOP_REACTIONS
) -> DataFrame:
    """Compute `top_reactions_by_drug` directly from the raw feed, as if it had been loaded into an empty store."""
    tables = open_tables(spark, source)
    records = materialize(
        clean_well_formed_records(tables.raw_reports).selectExpr(
            *RECORD_KEY,
            "safety_report_id",
            "status",
            f"{SUSPECT_NAMES} AS suspects",
            "array_compact(reactions.reaction_term) AS terms",
        )
    )
    weights = (
        match_watchlist(
            records.selectExpr(*RECORD_KEY, "inline(suspects)"), tables.watchlist
        )
        .join(
            deduplicate_across_batches(deduplicate_within_batch(records)),
            RECORD_KEY,
            "left_semi",
        )
        .groupBy(*RECORD_KEY, "slug")
        .agg(F.expr("count(*) AS suspect_rows"))
    )
    terms = records.join(weights, RECORD_KEY).selectExpr(
        "slug", "suspect_rows", "explode(terms) AS reaction_term"
    )
    return panels.rank_reactions(terms, limit)


def _iter_expanding_periods(
    reports: DataFrame, min_reports: int
) -> Iterator[DataFrame]:
    """Yield expanding lookback windows: at least `min_reports` reports, then 1000x as many, up to all dated reports."""
    daily_counts = sorted(
        reports.groupBy(unix_date("receipt_date")).count().dropna().collect(),
        reverse=True,
    )
    for (day, _), running_total in zip(
        daily_counts, accumulate(count for _, count in daily_counts)
    ):
        if running_total >= min_reports or day == daily_counts[-1][0]:
            period_reports = reports.where(
                f"receipt_date >= date_from_unix_date({day})"
            )
            yield materialize_lookup(
                period_reports.select("report_id", "safety_report_id", "receipt_date")
            )
            min_reports = 1000 * running_total
