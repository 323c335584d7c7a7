"""Data quality checks for the store: constraints, audit log reconciliation, completeness and plausibility."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casewatch.codes import IS_SUSPECT
from casewatch.functions import exprs
from casewatch.schemas import CHILD_TABLES, SERIOUSNESS_FLAGS, STORE_TABLES, primary_key
from casewatch.sources.tables import Source, open_tables

# Store constraints: unique and not-null as (table, column), foreign keys as (table, referenced table).
UNIQUE_KEYS = [
    *((table, primary_key(table)) for table in STORE_TABLES),
    ("reports", "safety_report_id"),
]
NOT_NULL_COLUMNS = [
    ("reports", "safety_report_id"),
    ("etl_runs", "drug_name"),
    ("etl_runs", "status"),
    *((table, "report_id") for table in CHILD_TABLES),
]
FOREIGN_KEYS = [
    *((table, "reports") for table in CHILD_TABLES),
    ("reports", "etl_runs"),
]

# Checks for implausible values that pass cleaning, as finding -> (table, condition).
PLAUSIBILITY_CHECKS = {
    "news_before_first_receipt": ("reports", "receipt_date < receive_date"),
    "serious_without_a_reason": (
        "reports",
        f"serious AND ({' OR '.join(SERIOUSNESS_FLAGS[1:])}) IS NOT TRUE",
    ),
    "reason_but_not_serious": (
        "reports",
        f"serious IS NOT TRUE AND ({' OR '.join(SERIOUSNESS_FLAGS[1:])})",
    ),
    "death_date_but_no_death": (
        "reports",
        "outcome != '' AND serious_death IS NOT TRUE",
    ),
    "age_out_of_range": ("patients", "age_years NOT BETWEEN 0 AND 120"),
    "weight_out_of_range": ("patients", "weight_kg NOT BETWEEN 0.2 AND 400"),
    "too_heavy_for_a_child": (
        "patients",
        "age_years < 12 AND weight_kg > 20 + 8 * age_years",
    ),
}


def check_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of each unique, not-null and foreign key constraint, which file storage does not enforce.

    Each table is scanned once. Foreign keys share the name of the key they reference, so a single shuffle that
    counts each value's occurrences by column name and table is enough to check every constraint.
    """
    tables = open_tables(spark, source)
    constraints = [
        (table, column, "unique", f"if(value IS NULL, 0, greatest({table} - 1, 0))")
        for table, column in UNIQUE_KEYS
    ]
    constraints += [
        (table, column, "not_null", f"if(value IS NULL, {table}, 0)")
        for table, column in NOT_NULL_COLUMNS
    ]
    constraints += [
        (
            table,
            primary_key(parent),
            "foreign_key",
            f"if(value IS NULL OR {parent} > 0, 0, {table})",
        )
        for table, parent in FOREIGN_KEYS
    ]

    def unpivot_constrained_columns(table: str) -> DataFrame:
        columns = sorted(
            {
                column
                for constraint_table, column, *_ in constraints
                if constraint_table == table
            }
        )
        map_entries = ", ".join(f"'{column}', string({column})" for column in columns)
        return tables[table].selectExpr(
            f"'{table}' AS owner", f"explode(map({map_entries})) AS (name, value)"
        )

    def build_result_expr(
        table: str, column: str, kind: str, violations_expr: str
    ) -> str:
        return f"""struct('{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind,
                          coalesce(sum({table}) FILTER (WHERE name = '{column}'), 0) AS rows_checked,
                          coalesce(sum({violations_expr}) FILTER (WHERE name = '{column}'), 0) AS violations)"""

    return (
        reduce(DataFrame.union, map(unpivot_constrained_columns, STORE_TABLES))
        .groupBy("name", "value")
        .agg(
            *exprs(
                *(f"count_if(owner = '{table}') AS {table}" for table in STORE_TABLES)
            )
        )
        .selectExpr(
            f"array({', '.join(build_result_expr(*constraint) for constraint in constraints)}) AS outcomes"
        )
        .selectExpr("inline(outcomes)")
    )


def reconcile_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the audit log with stored reports, marking each run `ok`, `mismatch`, `unfinished` or `unlogged`."""
    tables = open_tables(spark, source)
    stored_counts = tables.reports.groupBy("etl_run_id").agg(
        expr("count(*) AS stored_reports")
    )
    return (
        tables.etl_runs.selectExpr("*", "true AS logged")
        .join(stored_counts, "etl_run_id", "full")
        .fillna(0, ["stored_reports"])
        .selectExpr(
            "etl_run_id",
            "drug_name",
            "status",
            "rows_loaded",
            "stored_reports",
            "IF(status = 'complete', rows_extracted - rows_loaded - rows_skipped, NULL) AS implied_errors",
            """CASE WHEN logged IS NULL THEN 'unlogged'
                    WHEN status IS DISTINCT FROM 'complete' THEN 'unfinished'
                    WHEN rows_loaded IS DISTINCT FROM stored_reports THEN 'mismatch'
                    ELSE 'ok' END AS verdict""",
        )
    )


def field_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Count reports missing an age, weight, sex, named suspect drug or reaction, by year and country."""
    tables = open_tables(spark, source)
    # Maps each field to its source table and the condition under which it counts as populated.
    field_checks = {
        "age": ("patients", "age_years IS NOT NULL"),
        "weight": ("patients", "weight_kg IS NOT NULL"),
        "sex": ("patients", "sex IN ('male', 'female')"),
        "suspect": ("drugs", f"{IS_SUSPECT} AND generic_name != ''"),
        "reaction": ("reactions", "reaction_term != ''"),
    }

    def flag_populated_fields(table: str) -> DataFrame:
        conditions = {
            field: f"({condition})" if check_table == table else "false"
            for field, (check_table, condition) in field_checks.items()
        }
        populated = tables[table].where(" OR ".join(conditions.values()))
        return populated.selectExpr(
            "report_id",
            *(f"{condition} AS {field}" for field, condition in conditions.items()),
        )

    populated_flags = (
        reduce(DataFrame.union, map(flag_populated_fields, CHILD_TABLES))
        .groupBy("report_id")
        .agg(*exprs(*(f"bool_or({field}) AS {field}" for field in field_checks)))
    )
    return (
        tables.reports.join(populated_flags, "report_id", "left")
        .groupBy(expr("year(receipt_date) AS receipt_year"), "reporter_country")
        .agg(
            *exprs(
                "count(*) AS report_count",
                *(
                    f"count_if({field} IS NOT TRUE) AS no_{field}"
                    for field in field_checks
                ),
                f"count_if({' AND '.join(field_checks)}) AS complete_reports",
            )
        )
    )


def implausible_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Return reports with implausible values, one row per `finding`, for follow-up with their senders.

    The feed's age unit is not converted, so ages given in months or decades can be flagged here.
    """
    tables = open_tables(spark, source)

    def run_checks(table: str) -> DataFrame:
        checks = {
            finding: condition
            for finding, (check_table, condition) in PLAUSIBILITY_CHECKS.items()
            if check_table == table
        }
        findings_sql = ", ".join(
            f"IF({condition}, '{finding}', NULL)"
            for finding, condition in checks.items()
        )
        return (
            tables[table]
            .selectExpr("*", f"explode(array({findings_sql})) AS finding")
            .where("finding IS NOT NULL")
        )

    columns = ["safety_report_id", "finding", "receipt_date", "reporter_country"]
    patient_findings = (
        run_checks("patients")
        .select("report_id", "finding")
        .distinct()
        .join(tables.reports, "report_id")
    )
    return run_checks("reports").select(columns).union(patient_findings.select(columns))
