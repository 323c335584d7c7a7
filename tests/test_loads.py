"""Tests for the load entry points, checking both the returned results and every stored row."""

from functools import partial

import pytest

from casewatch.plans import loads
from casewatch.schemas import STORE_TABLES, primary_key
from casewatch.sources.archive import Archive
from casewatch.sources.store import Store
from tests.support import feed_model as model
from tests.support.datasets import assert_same_rows, only, collect_dicts
from tests.support.stores import (
    assert_store_integrity,
    get_store_contents,
    get_record_contents,
    read_store,
)

JOBS = [
    loads.full_load,
    loads.topup_load,
    loads.load_raw_batches,
    loads.incremental_load,
    loads.upsert_followups,
    loads.run_audit_log,
    loads.resume_interrupted_load,
]


@pytest.fixture(scope="module")
def ran(spark, data, tmp_path_factory):
    """Run all jobs and return a function mapping a job to its (result rows, written store, store directory)."""
    store_dirs = {job: tmp_path_factory.mktemp("store") for job in JOBS}
    bound_jobs = {job: partial(job, out=str(store_dirs[job])) for job in JOBS}
    results = data.run(spark, list(bound_jobs.values()))
    return lambda job: (
        results[bound_jobs[job]],
        read_store(spark, store_dirs[job]),
        store_dirs[job],
    )


@pytest.fixture(scope="module")
def records(data):
    return model.raw_records(data)


def batch_counts(reasons, batch_id):
    return model.count_outcomes(
        reason for record, reason in reasons.items() if record.batch_id == batch_id
    )


def child_counts(report, *tables):
    return {f"{table[:-1]}_rows": len(report[table]) for table in tables}


def assert_archived(spark, store_dir, batches):
    latest_records = {
        batch["brand"]: batch["records"]
        for batch in sorted(batches, key=lambda b: b["batch_id"])
    }
    archived_rows = collect_dicts(Archive(spark, f"{store_dir}/archive").read())
    assert {
        (row["brand"], row["pos"]): model.parse_json(row["payload"])
        for row in archived_rows
    } == {
        (brand, pos): record.document
        for brand in latest_records
        for pos, record in enumerate(latest_records[brand])
    }


def assert_old_rows_unchanged(store, data):
    for table in STORE_TABLES:
        rows_by_key = {row[primary_key(table)]: row for row in store[table]}
        assert all(rows_by_key[row[primary_key(table)]] == row for row in data[table])


def test_full_load(spark, ran, data):
    rows, store, store_dir = ran(loads.full_load)
    batches = [batch for batch in model.paged_batches(data) if batch["phase"] == "main"]
    extracted = [record for batch in batches for record in batch["records"]]
    reasons = model.classify_records(extracted)
    expected = [
        {
            "batch_id": b["batch_id"],
            "drug_name": b["brand"],
            **batch_counts(reasons, b["batch_id"]),
        }
        for b in batches
    ]
    assert_same_rows(rows, expected)
    assert get_store_contents(store) == get_record_contents(model.loaded(extracted))
    assert_store_integrity(store)
    assert_archived(spark, store_dir, batches)


def test_topup_load(spark, ran, data, records):
    rows, store, store_dir = ran(loads.topup_load)
    batches = [
        {
            "batch_id": target["target_id"],
            "brand": target["brand"],
            "records": [
                model.Record(record.record_id, target["target_id"], record.payload)
                for record in records
                if record.is_found("brand_name", target["brand"])
                or record.is_found("generic_name", target["generic"])
            ],
        }
        for target in data["search_targets"]
        if target["phase"] == "topup"
    ]
    extracted = [record for batch in batches for record in batch["records"]]
    reasons = model.classify_records(extracted, model.stored_ids(data))
    expected = [
        {
            "target_id": b["batch_id"],
            "drug_name": b["brand"],
            **batch_counts(reasons, b["batch_id"]),
        }
        for b in batches
    ]
    assert_same_rows(rows, expected)
    assert get_store_contents(store) == get_store_contents(data) | get_record_contents(
        model.loaded(extracted, model.stored_ids(data))
    )
    assert_store_integrity(store, data)
    assert_old_rows_unchanged(store, data)
    assert_archived(spark, store_dir, batches)


def test_load_raw_batches(ran, records):
    rows, store, _ = ran(loads.load_raw_batches)
    loaded_records = model.loaded(records)
    expected = [
        {
            "safety_report_id": r.id,
            "batch_id": r.batch_id,
            "receipt_date": r.header["receipt_date"],
            "serious": r.header["serious"],
            "age_years": r.patient["age_years"],
            "sex": r.patient["sex"],
            "drug_rows": len(r.drugs),
            "reaction_rows": len(r.reactions),
        }
        for r in loaded_records
    ]
    assert_same_rows(rows, expected)
    assert get_store_contents(store) == get_record_contents(loaded_records)
    assert_store_integrity(store)


def test_incremental_load(ran, data, records):
    rows, store, _ = ran(loads.incremental_load)
    existing = get_store_contents(data)
    merged = existing | get_record_contents(model.loaded(records, set(existing)))
    surrogate_keys = {
        report["safety_report_id"]: report["report_id"] for report in store["reports"]
    }
    expected = [
        {
            "safety_report_id": safety_id,
            "report_id": surrogate_keys[safety_id],
            "is_new": safety_id not in existing,
        }
        | child_counts(report, "patients", "drugs", "reactions")
        for safety_id, report in merged.items()
    ]
    assert_same_rows(rows, expected)
    assert get_store_contents(store) == merged
    assert_store_integrity(store, data)
    assert_old_rows_unchanged(store, data)


def test_upsert_followups(ran, data, records):
    rows, store, _ = ran(loads.upsert_followups)
    existing = get_store_contents(data)
    changes = [
        r
        for r in model.newest(records)
        if r.id not in existing
        or r.news > model.date_ordinal(existing[r.id]["receipt_date"])
    ]
    upserted = get_record_contents(changes)
    expected = [
        {
            "safety_report_id": safety_id,
            "action": (
                "kept"
                if safety_id not in upserted
                else "replaced" if safety_id in existing else "inserted"
            ),
            "receipt_date": report["receipt_date"],
            "serious": report["serious"],
            **child_counts(report, "drugs", "reactions"),
        }
        for safety_id, report in (existing | upserted).items()
    ]
    assert_same_rows(rows, expected)
    assert get_store_contents(store) == existing | upserted
    assert_store_integrity(store, data)
    stored_keys = {
        (report["safety_report_id"], report["report_id"]) for report in store["reports"]
    }
    assert stored_keys >= {
        (report["safety_report_id"], report["report_id"]) for report in data["reports"]
    }


def test_audit_log_and_rejects(spark, ran, data, records):
    rows, _, store_dir = ran(loads.run_audit_log)
    reasons = model.classify_records(records, model.stored_ids(data))
    target_brands = {
        target["target_id"]: target["brand"] for target in data["search_targets"]
    }
    batch_brands = {
        batch["batch_id"]: target_brands.get(batch["target_id"], "")
        for batch in data["extract_batches"]
    }
    registered_batch_ids = {
        batch["batch_id"]
        for batch in data["extract_batches"]
        if batch["landed_as"] == "records"
    }
    count_cols = ("rows_extracted", "rows_loaded", "rows_skipped", "rows_errored")
    expected = [
        {
            "batch_id": batch_id,
            "drug_name": batch_brands.get(batch_id, ""),
            "endpoint": "/drug/event",
        }
        | dict(zip(count_cols, batch_counts(reasons, batch_id).values()))
        | {"status": "complete", "error_message": None}
        for batch_id in registered_batch_ids | {record.batch_id for record in records}
    ]
    assert_same_rows(
        only(
            rows,
            "batch_id",
            "drug_name",
            "endpoint",
            *count_cols,
            "status",
            "error_message",
        ),
        expected,
    )
    assert all(row["started_at"] <= row["completed_at"] for row in rows)
    rejects = {
        (row["record_id"], row["reason"], row["payload"])
        for row in collect_dicts(Store(spark, str(store_dir)).rejects())
    }
    assert rejects == {
        (r.record_id, reason, r.payload)
        for r, reason in reasons.items()
        if model.outcome(reason) == "error"
    }


def test_resumed_load_matches_uninterrupted_load(ran, records):
    rows, store, _ = ran(loads.resume_interrupted_load)
    loaded_by_batch = model.group_by(
        model.loaded(records), lambda record: record.batch_id
    )
    expected = [
        {
            "batch_id": batch_id,
            "report_rows": len(loaded_by_batch[batch_id]),
            "patient_rows": len(loaded_by_batch[batch_id]),
            "drug_rows": sum(len(record.drugs) for record in loaded_by_batch[batch_id]),
            "reaction_rows": sum(
                len(record.reactions) for record in loaded_by_batch[batch_id]
            ),
            "complete_runs": 1,
        }
        for batch_id in {record.batch_id for record in records}
    ]
    assert_same_rows(rows, expected)
    assert get_store_contents(store) == get_record_contents(model.loaded(records))
    assert_store_integrity(store)


def test_missed_followups(spark, data, records):
    existing = get_store_contents(data)

    def get_terms(reactions):
        return {reaction["reaction_term"] for reaction in reactions} - {None}

    expected = [
        {
            "safety_report_id": r.id,
            "record_id": r.record_id,
            "stored_date": existing[r.id]["receipt_date"],
            "feed_date": r.header["receipt_date"],
            "became_serious": bool(
                r.header["serious"] and not existing[r.id]["serious"]
            ),
            "became_fatal": bool(
                r.header["serious_death"] and not existing[r.id]["serious_death"]
            ),
            "new_terms": sorted(
                get_terms(r.reactions) - get_terms(existing[r.id]["reactions"])
            ),
        }
        for r in model.newest(records)
        if r.id in existing
        and r.news > model.date_ordinal(existing[r.id]["receipt_date"])
    ]
    assert_same_rows(
        collect_dicts(loads.missed_followups(spark, data.folder)), expected
    )


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (loads.topup_load, "loaded > 0"),
        (loads.incremental_load, "is_new"),
        (loads.upsert_followups, "action != 'kept'"),
    ],
)
def test_load_is_idempotent(spark, odd, tmp_path, job, changed):
    assert not job(spark, odd.folder, out=str(tmp_path)).where(changed).isEmpty()
    first_snapshot = read_store(spark, tmp_path)
    assert job(spark, odd.folder, out=str(tmp_path)).where(changed).isEmpty()
    second_snapshot = read_store(spark, tmp_path)
    assert second_snapshot | {"etl_runs": None} == first_snapshot | {"etl_runs": None}
    assert_store_integrity(second_snapshot, odd)
