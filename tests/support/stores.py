"""Helpers to read a store back as one dict per report and compare it with the expected contents."""

from __future__ import annotations

import pyarrow.parquet as pq

from casewatch.schemas import CHILD_TABLES, STORE_TABLES, primary_key
from casewatch.sources.tables import Tables
from tests.support.feed_model import Record, group_by

_METADATA_COLUMNS = {"safety_report_id", "created_at", *map(primary_key, STORE_TABLES)}


def read_store(spark, root) -> dict[str, list[dict]]:
    tables = Tables(spark, str(root))
    return {
        table: [
            row
            for uri in tables.locations(table)
            for row in pq.read_table(uri.removeprefix("file:")).to_pylist()
        ]
        for table in STORE_TABLES
    }


def get_store_contents(store) -> dict[str, dict]:
    """Map each safety report id to its values and child rows, excluding key and timestamp columns."""

    def drop_metadata(row):
        return {
            column: value
            for column, value in row.items()
            if column not in _METADATA_COLUMNS
        }

    children = {
        table: group_by(
            sorted(store[table], key=lambda row: row[primary_key(table)]),
            lambda row: row["report_id"],
        )
        for table in CHILD_TABLES
    }
    return {
        report["safety_report_id"]: drop_metadata(report)
        | {
            table: [drop_metadata(row) for row in children[table][report["report_id"]]]
            for table in CHILD_TABLES
        }
        for report in store["reports"]
    }


def get_record_contents(records: list[Record]) -> dict[str, dict]:
    return {
        r.id: r.header
        | {"patients": [r.patient], "drugs": r.drugs, "reactions": r.reactions}
        for r in records
    }


def assert_store_integrity(store, baseline=None) -> None:
    """Assert that keys are unique, `created_at` is set, new reports have a complete run and orphans are unchanged."""

    def find_orphans(tables):
        report_ids = {report["report_id"] for report in tables["reports"]}
        return {
            (table, row[primary_key(table)])
            for table in CHILD_TABLES
            for row in tables[table]
            if row["report_id"] not in report_ids
        }

    for table, column in [
        *((table, primary_key(table)) for table in STORE_TABLES),
        ("reports", "safety_report_id"),
    ]:
        assert len({row[column] for row in store[table]} - {None}) == len(store[table])
    assert all(
        row["created_at"]
        for table in ("reports", *CHILD_TABLES)
        for row in store[table]
    )
    assert find_orphans(store) == (find_orphans(baseline) if baseline else set())
    baseline_ids = (
        {report["report_id"] for report in baseline["reports"]} if baseline else set()
    )
    complete_run_ids = {
        run["etl_run_id"]
        for run in store["etl_runs"]
        if run["status"] == "complete" and run.get("load_name")
    }
    assert all(
        report["etl_run_id"] in complete_run_ids
        for report in store["reports"]
        if report["report_id"] not in baseline_ids
    )
