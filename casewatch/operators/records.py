"""Validate and clean raw JSON reports. All transformations are row-level, run in the JVM, and support batch and streaming.

`validate_records` assigns each record the first status that applies:

* `not_object`: the payload is null, invalid JSON, or not a JSON object.
* `no_id`: the id is missing, null, "", false or the number 0.
* `malformed`: a field is present but has the wrong type. A missing field is valid; JSON null is not.
* `overflow`: the age or weight is too large for its column.
* `usable`.

Records with either of the last two statuses are considered well-formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewatch import codes
from casewatch.functions import documents
from casewatch.functions.documents import (
    entries_at,
    is_object,
    is_present,
    text_at,
    value_at,
)
from casewatch.functions.text import normalize_name
from casewatch.functions.values import (
    decode,
    to_non_negative_decimal,
    extract_numeric_text,
    overflows,
    to_date,
    to_flag,
)
from casewatch.schemas import SCHEMAS

STATUSES = ("not_object", "no_id", "malformed", "overflow", "usable")
IS_WELL_FORMED = "status IN ('usable', 'overflow')"
IS_UNREADABLE = "status IN ('not_object', 'malformed')"
IS_USABLE = "status = 'usable'"

# Mappings from cleaned column names to JSON keys in the raw feed.
DATE_KEYS = {"receipt_date": "receiptdate", "receive_date": "receivedate"}
FLAG_KEYS = {
    "serious": "serious",
    "serious_death": "seriousnessdeath",
    "serious_hospitalization": "seriousnesshospitalization",
    "serious_lifethreat": "seriousnesslifethreatening",
    "serious_disability": "seriousnessdisabling",
    "serious_congenital": "seriousnesscongenitalanomali",
    "serious_other": "seriousnessother",
}
MEASURE_KEYS = {"age_years": "patientonsetage", "weight_kg": "patientweight"}

HEADER_COLUMNS = (
    *DATE_KEYS,
    *FLAG_KEYS,
    "reporter_country",
    "reporter_qualification",
    "outcome",
)
PATIENT_COLUMNS = ("age_years", "sex", "weight_kg")

# Extracts the generic and product name of each suspect drug from a cleaned record. Matching needs only these two.
SUSPECT_NAMES = f"""transform(
    filter(drugs, drug -> drug.{codes.IS_SUSPECT}),
    drug -> struct(drug.generic_name AS generic_name, drug.medicinal_product AS medicinal_product))"""

# The scalar fields of a record, as strings.
SCALAR_FIELDS = value_at(
    "",
    f"""struct<
        {", ".join(f"{key}: string" for key in (*DATE_KEYS.values(), *FLAG_KEYS.values(), "occurcountry"))},
        primarysource: struct<qualification: string>,
        patient: struct<patientsex: string, patientdeath: struct<patientdeathdate: string>>>""",
)
_DRUG_FIELDS = """
    medicinalproduct: string, drugcharacterization: string, drugindication: string,
    openfda: struct<generic_name: array<string>, manufacturer_name: array<string>>"""
_REACTION_FIELDS = "reactionmeddrapt: string, reactionoutcome: string"

# Minimal schemas for validation. A drug entry retains only its keys, its nested objects' keys and their array lengths.
_DRUG_SHAPE_SCHEMA = "map<string, map<string, array<struct<>>>>"
_RECORD_SHAPE_SCHEMA = f"""struct<
    primarysource: struct<>,
    patient: struct<patientonsetage: string, patientweight: string, patientdeath: struct<>,
                    drug: array<{_DRUG_SHAPE_SCHEMA}>, reaction: array<struct<>>>>"""

_FALSE_OR_ZERO_PATTERN = r"^(false|-?0(\.0+)?([eE][+-]?\d+)?)\z"


def drug_entries(fields: str) -> str:
    """Build a SQL expression that extracts the given raw fields from each drug entry in `document`."""
    return entries_at(".patient.drug", f"struct<{fields}>")


def reaction_entries(fields: str) -> str:
    """Build a SQL expression that extracts the given raw fields from each reaction entry in `document`."""
    return entries_at(".patient.reaction", f"struct<{fields}>")


def drug_name_lists() -> str:
    """Build a SQL expression for the `brands` and `generics` of each drug entry in `document`, keeping only strings."""
    entries = drug_entries(
        "openfda: struct<brand_name: array<variant>, generic_name: array<variant>>"
    )
    brands = documents.filter_strings("entry.openfda.brand_name")
    generics = documents.filter_strings("entry.openfda.generic_name")
    return f"transform({entries}, entry -> struct({brands} AS brands, {generics} AS generics))"


def parse_records(
    raw_df: DataFrame, number_mode: str | None = documents.NUMBERS_AS_TEXT
) -> DataFrame:
    """Parse `payload`, adding `document`, `is_object` and `safety_report_id`."""
    # The strings "0" and "false" are valid ids, but the JSON values 0 and false are not. Only these rare rows are reparsed.
    is_string = "schema_of_variant(try_variant_get(try_parse_json(payload), '$.safetyreportid')) = 'STRING'"
    return (
        documents.with_parsed_document(raw_df, "payload", number_mode)
        .selectExpr(
            "*",
            f"{is_object()} AS is_object",
            f"{text_at('.safetyreportid')} AS id_text",
        )
        .selectExpr(
            "* EXCEPT (id_text)",
            f"""CASE WHEN id_text NOT RLIKE r'{_FALSE_OR_ZERO_PATTERN}' THEN nullif(id_text, '')
                     WHEN {is_string} THEN id_text END AS safety_report_id""",
        )
    )


def validate_records(
    raw_df: DataFrame, number_mode: str | None = documents.NUMBERS_AS_TEXT
) -> DataFrame:
    """Run `parse_records`, then add `status` and `faults` (the sorted keys that are malformed or overflow)."""
    numeric_columns = {key: f"{key}_numeral" for key in MEASURE_KEYS.values()}
    overflow_conditions = {
        key: overflows(numeric_columns[key], SCHEMAS["patients"][column])
        for column, key in MEASURE_KEYS.items()
    }
    validation_expr = """
        CASE WHEN NOT is_object THEN struct('not_object', array())
             WHEN safety_report_id IS NULL THEN struct('no_id', array())
             WHEN size(wrong_kind) > 0 THEN struct('malformed' AS col1, wrong_kind AS col2)
             WHEN size(too_large) > 0 THEN struct('overflow' AS col1, too_large AS col2)
             ELSE struct('usable', array()) END"""
    return (
        parse_records(raw_df, number_mode)
        .selectExpr("*", f"{value_at('', _RECORD_SHAPE_SCHEMA)} AS outline")
        .selectExpr(
            "*",
            f"coalesce(outline.patient.drug, {entries_at('.patient.drug', _DRUG_SHAPE_SCHEMA)}) AS outlines",
            *(
                f"{extract_numeric_text(f'outline.patient.{key}')} AS {name}"
                for key, name in numeric_columns.items()
            ),
        )
        .selectExpr(
            "*",
            f"{_matching_condition_names(_type_mismatch_conditions())} AS wrong_kind",
            f"{_matching_condition_names(overflow_conditions)} AS too_large",
        )
        # Use a generator so that downstream filters on status don't re-evaluate the checks.
        .selectExpr(
            "* EXCEPT (outline, outlines, wrong_kind, too_large)",
            f"inline(array({validation_expr})) AS (status, faults)",
        )
    )


def clean_records(validated_df: DataFrame) -> DataFrame:
    """Add the header and patient columns and the `drugs` and `reactions` arrays, in their storage format.

    The values are only meaningful for well-formed records. Columns that a job doesn't select are pruned.
    """
    role_expr = "coalesce(entry.drugcharacterization, '')"
    generic_name_expr = "coalesce(nullif(get(entry.openfda.generic_name, 0), ''), entry.medicinalproduct)"
    drug_expr = f"""struct(
        entry.medicinalproduct AS medicinal_product,
        {normalize_name(generic_name_expr)} AS generic_name,
        get(entry.openfda.manufacturer_name, 0) AS manufacturer_name,
        {role_expr} AS drug_role,
        coalesce({decode(role_expr, codes.DRUG_ROLES)}, 'unknown') AS drug_role_label,
        entry.drugindication AS indication)"""
    reaction_expr = f"""struct(
        entry.reactionmeddrapt AS reaction_term,
        {decode("entry.reactionoutcome", codes.REACTION_OUTCOMES)} AS outcome)"""
    patient_schema = SCHEMAS["patients"]
    return validated_df.selectExpr("*", f"{SCALAR_FIELDS} AS plain").selectExpr(
        "* EXCEPT (plain)",
        *(
            f"{to_date(f'plain.{key}')} AS {column}"
            for column, key in DATE_KEYS.items()
        ),
        *(
            f"{to_flag(f'plain.{key}')} AS {column}"
            for column, key in FLAG_KEYS.items()
        ),
        "plain.occurcountry AS reporter_country",
        f"{decode('plain.primarysource.qualification', codes.REPORTER_TYPES)} AS reporter_qualification",
        "plain.patient.patientdeath.patientdeathdate AS outcome",
        *(
            f"{to_non_negative_decimal(f'{key}_numeral', patient_schema[column])} AS {column}"
            for column, key in MEASURE_KEYS.items()
        ),
        f"{decode('plain.patient.patientsex', codes.SEXES)} AS sex",
        f"transform({drug_entries(_DRUG_FIELDS)}, entry -> {drug_expr}) AS drugs",
        f"transform({reaction_entries(_REACTION_FIELDS)}, entry -> {reaction_expr}) AS reactions",
    )


def clean_well_formed_records(raw_df: DataFrame) -> DataFrame:
    """Validate the raw records, keep the well-formed ones and clean them."""
    return clean_records(validate_records(raw_df).where(IS_WELL_FORMED))


def _type_mismatch_conditions() -> dict[str, str]:
    """Map each structural key to a SQL condition that is true when its value has the wrong type."""

    def is_invalid_object(path: str) -> str:
        return f"outline{path} IS NULL AND {is_present(path)}"

    def is_invalid_entry_list(path: str) -> str:
        return f"coalesce(exists(outline{path}, entry -> entry IS NULL), NOT {is_object(path)} AND {is_present(path)})"

    def is_invalid_name_list(key: str) -> str:
        is_empty = f"coalesce(array_size(entry['openfda']['{key}']), 0) = 0"
        return f"exists(outlines, entry -> map_contains_key(entry['openfda'], '{key}') AND {is_empty})"

    return {
        "primarysource": is_invalid_object(".primarysource"),
        "patient": is_invalid_object(".patient"),
        "patientdeath": is_invalid_object(".patient.patientdeath"),
        "drug": is_invalid_entry_list(".patient.drug"),
        "reaction": is_invalid_entry_list(".patient.reaction"),
        "openfda": "exists(outlines, entry -> map_contains_key(entry, 'openfda') AND entry['openfda'] IS NULL)",
        "generic_name": is_invalid_name_list("generic_name"),
        "manufacturer_name": is_invalid_name_list("manufacturer_name"),
    }


def _matching_condition_names(conditions: dict[str, str]) -> str:
    """Build a SQL expression for the sorted array of names whose condition is true."""
    names = ", ".join(
        f"IF({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    )
    return f"array_compact(array({names}))"
