"""Case-level jobs: retrieval, curation for analysis, change history and dimensional modelling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, expr, sort_array

from casewatch.codes import IS_SUSPECT
from casewatch.functions import exprs
from casewatch.functions.text import normalize_name
from casewatch.operators.history import build_report_versions
from casewatch.operators.pairing import pair_in_reports
from casewatch.operators.star import StarSchema
from casewatch.plans.duplicates import duplicate_case_clusters
from casewatch.plans.vocabulary import resolve_misspelt_drugs
from casewatch.session import parallel_map, run_concurrently
from casewatch.sources.case_files import CaseFiles
from casewatch.sources.scratch import materialize_lookup, materialize, new_scratch_path
from casewatch.sources.tables import Source, open_tables


def retrieve_cases(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2024, 10, 1),
    last_day: date = date(2024, 12, 31),
    ids: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Fetch complete cases by date range and by id, without a full scan of the store.

    `ids` is comma-separated and defaults to the ids of withdrawn reports. Results are read from a copy in `out`,
    which is written on the first request and reused afterwards.
    """
    tables = open_tables(spark, source)
    case_files = CaseFiles(spark, out or new_scratch_path(spark, "cases"))
    if not case_files.exists():
        case_files.write(tables)
    requested_ids_df = (
        spark.createDataFrame(zip(ids.split(",")), "safety_report_id string")
        if ids
        else tables.withdrawals
    )
    by_period_df, by_id_df = run_concurrently(
        spark,
        lambda: case_files.in_period(first_day, last_day),
        lambda: case_files.with_ids(requested_ids_df),
    )
    return by_period_df.selectExpr("'period' AS request", "*").union(
        by_id_df.selectExpr("'ids'", "*")
    )


def curate_cases(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Build the curated case table, standardising drug names and reaction terms and merging duplicates.

    Writes `out/cases` and `out/set_aside`; `out` must be a new path. Returns each report's case and `status`, which is
    the first that applies of `withdrawn`, `incomplete` (no suspect drug name or no term), `duplicate` and `kept`.
    """
    tables = open_tables(spark, source)
    out = out or new_scratch_path(spark, "curated")
    corrections_df = materialize_lookup(
        resolve_misspelt_drugs(spark, tables)
        .select("generic_name", "suggested_name")
        .dropna()
    )
    drugs_df = tables.drugs.where(IS_SUSPECT).join(
        corrections_df, "generic_name", "left"
    )
    drugs_df = drugs_df.withColumn(
        "generic_name", coalesce("suggested_name", "generic_name")
    ).where("generic_name != ''")
    reactions_df = tables.reactions.withColumn(
        "reaction_term", expr(normalize_name("reaction_term"))
    )
    drugs_df, reactions_df = parallel_map(
        spark, materialize, [drugs_df, reactions_df.where("reaction_term != ''")]
    )

    def flag_distinct_keys(df: DataFrame, key: str, flag_column: str) -> DataFrame:
        return df.selectExpr(key, f"true AS {flag_column}").distinct()

    reports_df = materialize(
        tables.reports.join(
            flag_distinct_keys(tables.withdrawals, "safety_report_id", "withdrawn"),
            "safety_report_id",
            "left",
        )
        .join(
            flag_distinct_keys(drugs_df, "report_id", "has_name"), "report_id", "left"
        )
        .join(
            flag_distinct_keys(reactions_df, "report_id", "has_term"),
            "report_id",
            "left",
        )
        .selectExpr(
            "*",
            "IF(withdrawn, 'withdrawn', IF(has_name AND has_term, NULL, 'incomplete')) AS fault",
        )
    )
    valid_tables = tables.replacing(
        reports=reports_df.where("fault IS NULL"),
        drugs=drugs_df,
        reactions=reactions_df,
    )
    clusters_df = materialize(duplicate_case_clusters(spark, valid_tables))
    masters_df = materialize_lookup(
        clusters_df.where("is_master").selectExpr(
            "cluster_id", "safety_report_id AS master"
        )
    )
    classified_df = materialize(
        reports_df.join(
            clusters_df.join(masters_df, "cluster_id"), "safety_report_id", "left"
        ).selectExpr(
            "report_id",
            "safety_report_id",
            "coalesce(fault, IF(NOT is_master, 'duplicate', 'kept')) AS status",
            "IF(fault IS NULL, coalesce(master, safety_report_id), NULL) AS case_id",
        )
    )

    def collect_by_case(df: DataFrame, column: str, alias: str) -> DataFrame:
        case_rows_df = df.join(classified_df.where("case_id IS NOT NULL"), "report_id")
        return case_rows_df.groupBy("case_id").agg(
            sort_array(collect_set(column)).alias(alias)
        )

    names_df = collect_by_case(drugs_df, "generic_name", "suspect_drugs")
    terms_df = collect_by_case(reactions_df, "reaction_term", "reactions")
    cases_df = materialize(names_df.join(terms_df, "case_id"), f"{out}/cases")
    excluded_df = materialize(
        classified_df.where("status != 'kept'").drop("report_id"), f"{out}/set_aside"
    )
    retained_df = cases_df.selectExpr(
        "case_id AS safety_report_id", "'kept' AS status", "*"
    )
    return retained_df.union(excluded_df.selectExpr("*", "array()", "array()"))


def report_change_history(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write every version of each report in the feed, with its cleaned content, to a new table at `out`.

    Returns each version's validity period, delivery count and the sections that `changed`.
    """
    history_df = materialize(
        build_report_versions(open_tables(spark, source).raw_reports), out
    )
    return history_df.select(
        "safety_report_id",
        "version",
        "record_id",
        "valid_from",
        "valid_to",
        "deliveries",
        "changed",
    )


def build_star_schema(
    spark: SparkSession, source: Source, out: str | None = None, instalments: int = 2
) -> DataFrame:
    """Incrementally load and validate the star schema in `out`, then return counts by year, drug and role."""
    model = StarSchema(spark, out or new_scratch_path(spark, "star"))
    model.extend(open_tables(spark, source), instalments)
    if violations := model.violations().collect():
        raise RuntimeError(f"the model in {model.root} is damaged: {dict(violations)}")

    facts_df = model["fact_report"].join(model["dim_date"], "date_key")
    group_columns = ["year", "drug_key", "drug_role"]
    report_drugs_df = model["report_drugs"].join(facts_df, "report_id")
    terms_df = pair_in_reports(
        facts_df, model["report_drugs"], model["report_reactions"]
    ).select(*group_columns, "reaction_key")
    return (
        report_drugs_df.select(*group_columns, "report_id", "serious", "sex")
        .unionByName(
            terms_df.distinct().join(model["dim_reaction"], "reaction_key"),
            allowMissingColumns=True,
        )
        .groupBy(*group_columns)
        .agg(
            *exprs(
                "count(report_id) AS report_count",
                "count_if(serious) AS serious_count",
                "count_if(sex = 'female') AS female_count",
                "count(reaction_term) AS distinct_terms",
            )
        )
        .join(model["dim_drug"], "drug_key")
        .selectExpr(
            "year AS receipt_year",
            "generic_name",
            "* EXCEPT (year, generic_name, drug_key)",
        )
    )
