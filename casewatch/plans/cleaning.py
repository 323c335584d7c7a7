"""Jobs that clean and validate the raw feed without loading it into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch import codes
from casewatch.functions import exprs
from casewatch.functions.documents import text_at
from casewatch.functions.values import (
    decode,
    is_non_negative,
    extract_numeric_text,
    to_date,
)
from casewatch.operators import records
from casewatch.operators.admission import (
    RECORD_KEY,
    first_batch_wins,
    clear_valid_payloads,
    get_rejected_records,
    with_outcomes,
)
from casewatch.operators.records import validate_records, clean_well_formed_records
from casewatch.sources.scratch import materialize
from casewatch.sources.tables import Source, open_tables


def flatten_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Return each well-formed record's header: parsed dates, the seven seriousness flags, country and reporter."""
    cleaned_df = clean_well_formed_records(open_tables(spark, source).raw_reports)
    return cleaned_df.select("record_id", "safety_report_id", *records.HEADER_COLUMNS)


def flatten_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the patient's age, sex and weight for each usable record, or nulls if it has no patient."""
    cleaned_df = clean_well_formed_records(
        open_tables(spark, source).raw_reports
    ).where(records.IS_USABLE)
    return cleaned_df.select("record_id", "safety_report_id", *records.PATIENT_COLUMNS)


def explode_drugs(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per drug entry of each well-formed record. A missing generic name falls back to the product name."""
    return _explode_entries(open_tables(spark, source).raw_reports, "drugs")


def explode_reactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per reaction entry of each well-formed record, with the term unchanged and the outcome decoded."""
    return _explode_entries(open_tables(spark, source).raw_reports, "reactions")


def record_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the load and report whether each raw record would be loaded, skipped or rejected, and why."""
    tables = open_tables(spark, source)
    validated_df = materialize(
        validate_records(tables.raw_reports).select(
            *RECORD_KEY, "safety_report_id", "status"
        )
    )
    outcomes_df = with_outcomes(validated_df, tables.reports)
    return outcomes_df.select(
        "record_id", "batch_id", "safety_report_id", "outcome", "reason"
    )


def target_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the dry-run outcomes by search target to show how many records each would add to the store.

    A low `new_share` indicates a target that is no longer worth querying. Targets without records have zero counts.
    """
    tables = open_tables(spark, source)
    count_conditions = {
        "extracted": "true",
        "loaded": "outcome = 'loaded'",
        "skipped": "outcome = 'skipped'",
        "errors": "outcome = 'error'",
    }
    target_counts_df = (
        record_outcomes(spark, tables)
        .groupBy("batch_id")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in count_conditions.items()
                )
            )
        )
        .join(tables.extract_batches, "batch_id")
        .groupBy("target_id")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in count_conditions)))
    )
    targets_df = tables.search_targets.join(
        target_counts_df, "target_id", "left"
    ).fillna(0)
    return targets_df.selectExpr("*", "try_divide(loaded, extracted) AS new_share")


def quarantine_errors(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write the records a load would reject, with their raw payloads and validation errors, to a new table at `out`."""
    tables = open_tables(spark, source)
    validated_df = clear_valid_payloads(validate_records(tables.raw_reports))
    validated_df = materialize(
        validated_df.select(
            *RECORD_KEY, "safety_report_id", "status", "faults", "payload"
        )
    )
    rejected_df = get_rejected_records(
        validated_df, first_batch_wins(validated_df, tables.reports)
    )
    return materialize(
        rejected_df.select("record_id", "batch_id", "reason", "faults", "payload"), out
    )


def raw_value_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count occurrences of each raw date, measure and code that cleaning discards from well-formed records."""

    def is_unknown_code(labels: dict[str, str]) -> str:
        return f"{decode('text', labels)} IS NULL"

    # Map each field to the array of its raw values in a record and the condition under which a value is discarded.
    is_invalid_date = f"{to_date('text')} IS NULL"
    is_invalid_measure = f"NOT {is_non_negative(extract_numeric_text('text'))}"
    field_checks = {
        **{
            key: (f"array(plain.{key})", is_invalid_date)
            for key in records.DATE_KEYS.values()
        },
        **{
            key: (f"array({text_at(f'.patient.{key}')})", is_invalid_measure)
            for key in records.MEASURE_KEYS.values()
        },
        "qualification": (
            "array(plain.primarysource.qualification)",
            is_unknown_code(codes.REPORTER_TYPES),
        ),
        "patientsex": ("array(plain.patient.patientsex)", is_unknown_code(codes.SEXES)),
        "drugcharacterization": (
            f"{records.drug_entries('drugcharacterization: string')}.drugcharacterization",
            is_unknown_code(codes.DRUG_ROLES),
        ),
        "reactionoutcome": (
            f"{records.reaction_entries('reactionoutcome: string')}.reactionoutcome",
            is_unknown_code(codes.REACTION_OUTCOMES),
        ),
    }
    discarded_values = ", ".join(
        f"""transform(filter({raw_values}, text -> text IS NOT NULL AND {is_discarded}),
                      text -> struct('{field}' AS field, text AS raw_value))"""
        for field, (raw_values, is_discarded) in field_checks.items()
    )
    return (
        validate_records(open_tables(spark, source).raw_reports)
        .where(records.IS_WELL_FORMED)
        .selectExpr("*", f"{records.SCALAR_FIELDS} AS plain")
        .selectExpr("record_id", f"inline(concat({discarded_values}))")
        .groupBy("field", "raw_value")
        .agg(
            *exprs(
                "count(*) AS occurrences",
                "count(DISTINCT record_id) AS records",
                "min(record_id) AS first_record_id",
            )
        )
    )


def _explode_entries(raw_df: DataFrame, array_column: str) -> DataFrame:
    exploded_df = clean_well_formed_records(raw_df).selectExpr(
        "*", f"posexplode_outer({array_column}) AS (seq, entry)"
    )
    # With plain posexplode, Spark would evaluate the array a second time just to check whether it is empty.
    return exploded_df.where("seq IS NOT NULL").select(
        "record_id", "seq", "safety_report_id", "entry.*"
    )
