"""Tables for periodic safety reports and for manual assessment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casewatch.codes import IS_SUSPECT
from casewatch.functions import exprs
from casewatch.functions.quarters import quarter_number, quarter_start
from casewatch.functions.text import extract_label_generic
from casewatch.operators.cohorts import (
    build_cohort,
    deduplicate_patients,
    build_suspect_cohort,
)
from casewatch.operators.matching import match_terms
from casewatch.operators.pairing import pair_in_reports
from casewatch.operators.panels import materialize_cohort
from casewatch.operators.ranking import top_n_per_group
from casewatch.schemas import SERIOUSNESS_FLAGS
from casewatch.sources.scratch import materialize
from casewatch.sources.tables import Source, open_tables

# Any other reaction outcome is counted as unknown.
KNOWN_OUTCOMES = (
    "recovered",
    "recovering",
    "not_recovered",
    "recovered_with_sequelae",
    "fatal",
)


def case_line_listing(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write one row per suspect drug and reaction in each report, with report details and demographics, to `out`."""
    tables = open_tables(spark, source)
    report_details = tables.reports.select(
        "report_id", "safety_report_id", "receipt_date", "serious"
    )
    line_listing = pair_in_reports(
        report_details.join(deduplicate_patients(tables.patients), "report_id", "left"),
        tables.drugs.where(IS_SUSPECT).select(
            "report_id", "drug_id", "medicinal_product", "generic_name"
        ),
        tables.reactions.selectExpr(
            "report_id", "reaction_id", "reaction_term", "outcome AS reaction_outcome"
        ),
    ).select(
        "drug_id",
        "reaction_id",
        "safety_report_id",
        "receipt_date",
        "serious",
        "medicinal_product",
        "generic_name",
        "reaction_term",
        "reaction_outcome",
        "sex",
        "age_years",
    )
    return materialize(line_listing, out)


def seriousness_by_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Count each suspect watchlist drug's reports by sex and age band, in total and per seriousness flag."""
    tables = open_tables(spark, source)
    age_band = """
        CASE WHEN age_years < 0 THEN 'unknown' WHEN age_years < 18 THEN '0-17' WHEN age_years < 65 THEN '18-64'
             WHEN age_years <= 120 THEN '65+' ELSE 'unknown' END AS age_band"""
    return (
        build_suspect_cohort(tables.watchlist, tables.reports, tables.drugs)
        .join(deduplicate_patients(tables.patients), "report_id", "left")
        .groupBy(
            "slug",
            *exprs("IF(sex IN ('male', 'female'), sex, 'unknown') AS sex", age_band),
        )
        .agg(
            *exprs(
                "count(*) AS report_count",
                *(f"count_if({flag}) AS {flag}" for flag in SERIOUSNESS_FLAGS),
            )
        )
    )


def reaction_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count outcomes per suspect watchlist drug and reaction, with the share of known outcomes that are fatal."""
    tables = open_tables(spark, source)
    known_total = f"({' + '.join(KNOWN_OUTCOMES)})"
    return (
        materialize_cohort(
            tables.watchlist, tables.reports, tables.drugs.where(IS_SUSPECT)
        )
        .join(tables.reactions.where("reaction_term IS NOT NULL"), "report_id")
        .groupBy("slug", "reaction_term")
        .agg(
            *exprs(
                "count(*) AS n",
                *(
                    f"count_if(outcome = '{outcome}') AS {outcome}"
                    for outcome in KNOWN_OUTCOMES
                ),
            )
        )
        .selectExpr(
            "*",
            f"n - {known_total} AS unknown",
            f"try_divide(fatal, {known_total}) AS fatal_share",
        )
    )


def country_reporter_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count reports by watchlist drug, country and reporter type. `grain` distinguishes subtotals from null keys."""
    tables = open_tables(spark, source)
    group_columns = ["slug", "reporter_country", "reporter_qualification"]
    grouping_sets = [
        group_columns,
        ["slug", "reporter_country"],
        ["slug", "reporter_qualification"],
        ["slug"],
    ]
    count_exprs = {
        "report_count": "count(*)",
        "serious_count": "count_if(serious)",
        "death_count": "count_if(serious_death)",
    }
    return (
        build_cohort(tables.watchlist, tables.reports, tables.drugs)
        .groupingSets(grouping_sets, *group_columns)
        .agg(
            expr(
                "array('both', 'country', 'reporter', 'total')[CAST(grouping_id() AS int)] AS grain"
            ),
            *exprs(
                *(f"{count_expr} AS {name}" for name, count_expr in count_exprs.items())
            ),
        )
        .select(
            "slug", "grain", "reporter_country", "reporter_qualification", *count_exprs
        )
    )


def manufacturer_quarterly(spark: SparkSession, source: Source) -> DataFrame:
    """Return quarterly and cumulative report counts per manufacturer and suspect drug, filling in missing quarters."""
    tables = open_tables(spark, source)
    product_keys = ["manufacturer_name", "generic_name"]
    window = "OVER (PARTITION BY manufacturer_name, generic_name ORDER BY reported_in)"
    return (
        tables.drugs.where(IS_SUSPECT)
        .select("report_id", *product_keys)
        .where("manufacturer_name IS NOT NULL AND generic_name IS NOT NULL")
        .distinct()
        .join(tables.reports.where("receipt_date IS NOT NULL"), "report_id")
        .groupBy(
            *product_keys, expr(f"{quarter_number('receipt_date')} AS reported_in")
        )
        .agg(*exprs("count(*) AS reports", "count_if(serious) AS serious"))
        .selectExpr(
            "*",
            f"sum(reports) {window} AS cumulative_reports",
            f"sum(serious) {window} AS cumulative_serious",
            f"coalesce(lead(reported_in) {window} - 1, reported_in) AS quiet_until",
        )
        .selectExpr("*", "explode(sequence(reported_in, quiet_until)) AS shown")
        .selectExpr(
            *product_keys,
            f"{quarter_start('shown')} AS quarter",
            "IF(shown = reported_in, reports, 0) AS report_count",
            "IF(shown = reported_in, serious, 0) AS serious_count",
            "cumulative_reports",
            "cumulative_serious",
        )
    )


def followup_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the days from initial receipt to the latest follow-up, by year and reporter type.

    The mean and percentiles cover positive lags only. Percentiles are exact and are computed from a histogram with
    one row per lag value, which avoids sorting the individual reports in each group.
    """
    partition = "PARTITION BY receive_year, reporter_qualification"
    return (
        open_tables(spark, source)
        .reports.where("receipt_date IS NOT NULL AND receive_date IS NOT NULL")
        .groupBy(
            *exprs(
                "year(receive_date) AS receive_year",
                "reporter_qualification",
                "datediff(receipt_date, receive_date) AS days",
            )
        )
        .agg(expr("count(*) AS n"))
        .selectExpr("*", "IF(days > 0, n, 0) AS positive")
        .selectExpr(
            "*",
            f"sum(positive) OVER ({partition} ORDER BY days) AS so_far",
            f"sum(positive) OVER ({partition}) AS total",
        )
        .groupBy("receive_year", "reporter_qualification")
        .agg(
            *exprs(
                "sum(n) AS report_count",
                "sum(IF(days < 0, n, 0)) AS negative_lags",
                "sum(positive) AS followed_up",
                "try_divide(sum(days * positive), sum(positive)) AS mean_days",
                "min(days) FILTER (WHERE days > 0 AND 2 * so_far >= total) AS median_days",
                "min(days) FILTER (WHERE days > 0 AND 10 * so_far >= 9 * total) AS p90_days",
            )
        )
    )


def watchlist_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the reports each slug matches, and those it misses that match only the generic name in its label."""
    tables = open_tables(spark, source)
    watchlist = tables.watchlist.selectExpr(
        "slug", f"{extract_label_generic('label')} AS generic_term"
    )
    terms = watchlist.selectExpr(
        "slug", "stack(2, true, lower(slug), false, generic_term) AS (is_slug, term)"
    )
    counts = (
        match_terms(tables.drugs, terms.where("term IS NOT NULL"))
        .groupBy("slug", "report_id")
        .agg(expr("bool_or(is_slug) AS found"))
        .join(tables.reports, "report_id", "left_semi")
        .groupBy("slug")
        .agg(
            *exprs(
                "count_if(found) AS found_reports",
                "count_if(NOT found) AS missed_reports",
            )
        )
    )
    return (
        watchlist.join(counts, "slug", "left")
        .fillna(0)
        .selectExpr(
            "*", "try_divide(found_reports, found_reports + missed_reports) AS coverage"
        )
    )


def review_sample(
    spark: SparkSession, source: Source, size: int = 25, seed: int = 1
) -> DataFrame:
    """Sample up to `size` serious and `size` other reports per suspect watchlist drug, with sampling weights.

    Each stratum is ordered by a seeded hash, so the sample doesn't depend on row order, partitioning or retries.
    """
    tables = open_tables(spark, source)
    cohort = build_suspect_cohort(
        tables.watchlist, tables.reports, tables.drugs
    ).selectExpr(
        "slug", "report_id", "safety_report_id", "serious IS TRUE AS is_serious"
    )
    stratum_sizes = cohort.groupBy("slug", "is_serious").agg(
        expr("count(*) AS stratum_size")
    )
    return (
        top_n_per_group(
            cohort,
            "slug, is_serious",
            f"xxhash64({seed:d}L, slug, safety_report_id), report_id",
            size,
        )
        .join(stratum_sizes, ["slug", "is_serious"])
        .selectExpr(
            "slug",
            "safety_report_id",
            "is_serious",
            "stratum_size",
            f"stratum_size / least(stratum_size, {size:d}) AS weight",
        )
    )
