"""Shared transformations for store analyses: drug rows by role, reaction terms, patients and watchlist cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewatch.codes import IS_CONCOMITANT, IS_INTERACTING, IS_SUSPECT
from casewatch.functions import exprs
from casewatch.functions.arithmetic import percent
from casewatch.operators.matching import match_watchlist
from casewatch.operators.pairing import repartition_if_large

# KPI counts over a set of distinct reports. Null flags are treated as false.
KPI_COUNTS = {
    "total_reports": "count(*)",
    "serious_reports": "count_if(serious)",
    "death_reports": "count_if(serious_death)",
}
KPI_AGGREGATES = [f"{count} AS {name}" for name, count in KPI_COUNTS.items()]
PCT_SERIOUS = f"{percent('serious_reports', 'total_reports', 1)} AS pct_serious"
KPI_COLUMNS = [*KPI_COUNTS, "pct_serious"]


def select_drug_names(
    drugs: DataFrame, role_filter: str = "true", alias: str = "generic_name"
) -> DataFrame:
    """Select `report_id` and the non-null generic name from drug rows matching `role_filter`, keeping duplicates."""
    return drugs.where(f"({role_filter}) AND generic_name IS NOT NULL").selectExpr(
        "report_id", f"generic_name AS {alias}"
    )


def select_reaction_terms(reactions: DataFrame) -> DataFrame:
    """Select `report_id` and non-null `reaction_term` from the reaction rows, keeping duplicates."""
    return reactions.where("reaction_term IS NOT NULL").select(
        "report_id", "reaction_term"
    )


def get_suspect_reports(reports: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return one row per report and distinct non-null `generic_name` among its suspect drugs."""
    return (
        repartition_if_large(select_drug_names(drugs, IS_SUSPECT))
        .distinct()
        .join(reports, "report_id")
    )


def deduplicate_patients(patients: DataFrame) -> DataFrame:
    """Keep the patient with the lowest `patient_id` per report, so that joins never duplicate a report."""
    columns = (
        f"min_by({column}, patient_id) AS {column}"
        for column in ("age_years", "sex", "weight_kg")
    )
    return repartition_if_large(patients).groupBy("report_id").agg(*exprs(*columns))


def build_cohort(
    watchlist: DataFrame, reports: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Return one row per `slug` and matching report, with the report's columns and matching drug row counts by role.

    `suspect_rows` lets downstream joins weight a report instead of duplicating it for each drug row.
    """
    return (
        match_watchlist(drugs, watchlist)
        .groupBy("slug", "report_id")
        .agg(
            *exprs(
                "count(*) AS matching_rows",
                f"count_if({IS_SUSPECT}) AS suspect_rows",
                f"count_if({IS_CONCOMITANT}) AS concomitant_rows",
                f"count_if({IS_INTERACTING}) AS interacting_rows",
            )
        )
        .join(reports, "report_id")
    )


def build_suspect_cohort(
    watchlist: DataFrame, reports: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Run `build_cohort` on suspect drug rows only. The role filter is pushed down to the scan."""
    return build_cohort(watchlist, reports, drugs.where(IS_SUSPECT))


def join_watchlist_kpis(counts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Join each slug's `KPI_COUNTS` to the watchlist, fill missing counts with zero, and add `pct_serious`."""
    return (
        watchlist.join(counts, "slug", "left")
        .fillna(0, list(KPI_COUNTS))
        .selectExpr("*", PCT_SERIOUS)
    )
