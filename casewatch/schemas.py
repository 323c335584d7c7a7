"""Explicit schemas for every table the library reads or writes. Schemas are never inferred."""

SERIOUSNESS_FLAGS = (
    "serious",
    "serious_death",
    "serious_hospitalization",
    "serious_lifethreat",
    "serious_disability",
    "serious_congenital",
    "serious_other",
)

CHILD_TABLES = ("patients", "drugs", "reactions")
REPORT_TABLES = ("reports", *CHILD_TABLES)
STORE_TABLES = ("etl_runs", *REPORT_TABLES)

SCHEMAS: dict[str, dict[str, str]] = {
    "search_targets": {
        "target_id": "bigint",
        "phase": "string",
        "brand": "string",
        "generic": "string",
    },
    "watchlist": {"ord": "bigint", "slug": "string", "label": "string"},
    "extract_batches": {
        "batch_id": "bigint",
        "target_id": "bigint",
        "landed_as": "string",
        "requested_at": "timestamp",
    },
    "response_pages": {
        "batch_id": "bigint",
        "page_no": "int",
        "attempt": "int",
        "http_status": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
    "raw_reports": {
        "record_id": "bigint",
        "batch_id": "bigint",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    "withdrawals": {
        "safety_report_id": "string",
        "requested_at": "timestamp",
        "reason": "string",
    },
    "etl_runs": {
        "etl_run_id": "bigint",
        "drug_name": "string",
        "endpoint": "string",
        "rows_extracted": "bigint",
        "rows_loaded": "bigint",
        "rows_skipped": "bigint",
        "status": "string",
        "error_message": "string",
        "started_at": "timestamp",
        "completed_at": "timestamp",
    },
    "reports": {
        "report_id": "bigint",
        "safety_report_id": "string",
        "receipt_date": "date",
        "receive_date": "date",
        **dict.fromkeys(SERIOUSNESS_FLAGS, "boolean"),
        "reporter_country": "string",
        "reporter_qualification": "string",
        "outcome": "string",
        "created_at": "timestamp",
        "etl_run_id": "bigint",
    },
    "patients": {
        "patient_id": "bigint",
        "report_id": "bigint",
        "age_years": "decimal(5,1)",
        "sex": "string",
        "weight_kg": "decimal(6,2)",
        "created_at": "timestamp",
    },
    "drugs": {
        "drug_id": "bigint",
        "report_id": "bigint",
        "medicinal_product": "string",
        "generic_name": "string",
        "manufacturer_name": "string",
        "drug_role": "string",
        "drug_role_label": "string",
        "indication": "string",
        "created_at": "timestamp",
    },
    "reactions": {
        "reaction_id": "bigint",
        "report_id": "bigint",
        "reaction_term": "string",
        "outcome": "string",
        "created_at": "timestamp",
    },
    "rejects": {
        "load_name": "string",
        "batch_id": "bigint",
        "record_id": "bigint",
        "reason": "string",
        "faults": "array<string>",
        "payload": "string",
    },
}

# Loads write three extra columns to the etl_runs files. They are null for runs logged by other tools.
AUDIT_LOG_SCHEMA = {
    **SCHEMAS["etl_runs"],
    "load_name": "string",
    "batch_id": "bigint",
    "rows_errored": "bigint",
}


def primary_key(table: str) -> str:
    """Return the surrogate key of a store table, which is its first column."""
    return next(iter(SCHEMAS[table]))


def to_ddl(schema: dict[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {data_type}" for column, data_type in schema.items())
