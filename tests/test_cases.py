"""Tests for the case, dump and single-drug jobs against brute-force reference models and synthetic examples."""

import json
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from casewatch.operators.star import STAR_SCHEMAS, StarSchema
from casewatch.plans import cases, loads, profiles
from casewatch.schemas import CHILD_TABLES
from casewatch.sources.case_files import CaseFiles
from casewatch.sources.dumps import read_dumps, write_dumps
from casewatch.sources.tables import Tables
from casewatch.streaming import jobs
from tests.support import feed_model as model
from tests.support.datasets import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.samples import NOON, make_raw_rows, make_store_rows
from tests.support.stores import get_store_contents, get_record_contents


def expected_history(data):
    def get_sections(record):
        entries = {
            name: sorted(map(repr, getattr(record, name)))
            for name in ("drugs", "reactions")
        }
        return entries | {"patient": record.patient, "report": record.header}

    usable = sorted(
        (r for r in model.raw_records(data) if r.status == "usable"),
        key=lambda r: r.fetched_at,
    )
    for safety_report_id, records in model.group_by(
        usable, lambda record: record.id
    ).items():
        versions = [
            (content, list(deliveries))
            for content, deliveries in groupby(records, get_sections)
        ]
        for i, (content, deliveries) in enumerate(versions):
            yield {
                "safety_report_id": safety_report_id,
                "version": i + 1,
                "record_id": deliveries[0].record_id,
                "valid_from": deliveries[0].fetched_at,
                "valid_to": next(
                    (later[0].fetched_at for _, later in versions[i + 1 :]), None
                ),
                "deliveries": len(deliveries),
                "changed": sorted(
                    section
                    for section in content
                    if i and content[section] != versions[i - 1][0][section]
                ),
            }


def expected_dump_runs(data):
    brand_by_target = {
        target["target_id"]: target["brand"] for target in data["search_targets"]
    }
    brands = sorted(set(brand_by_target.values()))
    matched_batches = (
        batch
        for batch in data["extract_batches"]
        if batch["target_id"] in brand_by_target
    )
    dump_by_batch = {
        batch["batch_id"]: brands.index(brand_by_target[batch["target_id"]])
        for batch in matched_batches
    }
    dump_records = [
        model.Record(record.record_id, dump_by_batch[record.batch_id], record.payload)
        for record in model.raw_records(data)
        if record.batch_id in dump_by_batch and record.document is not model.NOT_JSON
    ]
    reasons = model.classify_records(dump_records, model.stored_ids(data))
    for dump_id, brand in enumerate(brands):
        dump_reasons = {
            record: reason
            for record, reason in reasons.items()
            if record.batch_id == dump_id
        }
        counts = model.count_outcomes(dump_reasons.values()).values()
        yield {
            "drug_name": brand,
            "endpoint": "/drug/event",
            "status": "complete",
            **dict(
                zip(
                    ("rows_extracted", "rows_loaded", "rows_skipped", "rows_errored"),
                    counts,
                )
            ),
            "drug_rows": sum(
                len(record.drugs)
                for record in dump_reasons
                if dump_reasons[record] == "new"
            ),
            "reaction_rows": sum(
                len(record.reactions)
                for record in dump_reasons
                if dump_reasons[record] == "new"
            ),
        }


def expected_states(data):
    stored = get_store_contents(data)
    withdrawn_ids = {request["safety_report_id"] for request in data["withdrawals"]} - {
        None
    }
    known = (
        get_record_contents(model.first_record_per_id(model.raw_records(data))) | stored
    )
    for safety_report_id in known.keys() | withdrawn_ids:
        is_active = safety_report_id not in withdrawn_ids
        states = (
            ("removed", "kept")
            if safety_report_id in stored
            else ("barred", "added") if safety_report_id in known else ("pending",)
        )
        child_counts = {
            f"{table[:-1]}_rows": (
                len(known[safety_report_id][table]) if is_active else 0
            )
            for table in CHILD_TABLES
        }
        yield {
            "safety_report_id": safety_report_id,
            "state": states[is_active],
            "report_rows": int(is_active),
        } | child_counts


EXPECTED = {
    cases.report_change_history: expected_history,
    loads.load_dump_files: expected_dump_runs,
    jobs.stream_lasting_withdrawals: expected_states,
}


@pytest.fixture(scope="module")
def results(spark, data):
    return data.run(spark, list(EXPECTED))


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_reference_model(results, data, job):
    assert_same_rows(results[job], list(EXPECTED[job](data)))


def test_change_history_handles_hot_key_versions_across_hour_boundaries(
    spark, make_data
):
    rng = random.Random(6)
    timestamps = [NOON + timedelta(minutes=10 * rng.randrange(200)) for _ in range(150)]
    payloads = [
        json.dumps({"safetyreportid": "a", "serious": int(rng.random() < 0.15)})
        for _ in timestamps
    ]
    data = make_data(
        raw_reports=[
            (record_id, 0, *row)
            for record_id, row in enumerate(zip(timestamps, payloads))
        ]
    )
    assert_same_rows(
        collect_dicts(cases.report_change_history(spark, data.folder)),
        list(expected_history(data)),
    )


def test_dump_round_trip_preserves_edge_case_brands_and_order_across_folders(
    spark, tmp_path
):
    rows = [
        (brand, record_id, str(record_id))
        for brand in ("", ".a/b%", "velor xr+")
        for record_id in range(12)
    ]
    records_df = spark.createDataFrame(
        rows, "brand string, record_id long, payload string"
    )
    write_dumps(
        records_df, records_df.select("brand"), f"{tmp_path}/dumps", file_bytes=2
    )
    assert json.loads((tmp_path / "dumps/10/velor xr%2B_raw.json").read_text()) == [10]
    loaded_df, batches_df = read_dumps(spark, f"{tmp_path}/dumps")
    sorted_rows = collect_sorted_tuples(
        loaded_df.join(batches_df, "batch_id").select(
            "batch_id", "record_id", "drug_name", "payload"
        )
    )
    assert [row[2:] for row in sorted_rows] == [row[::2] for row in rows]


def test_curation_standardises_before_deduplicating(spark, make_data):
    def make_report(name, *terms, **overrides):
        drug = {
            "generic_name": name,
            "drug_role": "1",
            "manufacturer_name": "Acme" if name == "velorine" else None,
        }
        event = {"reporter_country": "US", "receive_date": date(2024, 1, 1)} | overrides
        return event | {
            "patients": [{"sex": "male", "age_years": Decimal(40)}],
            "drugs": [drug],
            "terms": terms,
        }

    reports = [
        make_report("velorine", "Dry  eye"),
        make_report("vleorine", " DRY EYE", "Rash", receipt_date=date(2024, 2, 1)),
        make_report("velorine", "Dry eye", "Cough", receipt_date=date(2024, 3, 1)),
        make_report("velorine", " ", None),
        make_report("", "Rash"),
        make_report("quillan", "Rash"),
    ]
    assert collect_sorted_tuples(
        cases.curate_cases(
            spark, make_data(withdrawals=[("r3",)], **make_store_rows(reports)).folder
        )
    ) == [
        ("r1", "duplicate", "r2", [], []),
        ("r2", "kept", "r2", ["velorine"], ["dry eye", "rash"]),
        ("r3", "withdrawn", None, [], []),
        ("r4", "incomplete", None, [], []),
        ("r5", "incomplete", None, [], []),
        ("r6", "kept", "r6", ["quillan"], ["rash"]),
    ]


def test_refresh_one_drug_reports_metrics_before_and_after_top_up(
    spark, make_data, tmp_path
):
    drug = {
        "drugcharacterization": "1",
        "medicinalproduct": "VELOR",
        "openfda": {"brand_name": ["Velor"]},
    }
    record = {
        "receiptdate": "20240505",
        "patient": {"drug": drug, "reaction": {"reactionmeddrapt": "Cough"}},
    }
    data = make_data(
        watchlist=[(0, "velor", None)],
        search_targets=[
            (2, "topup", "other", "other"),
            (1, "topup", "velor", "velorine"),
        ],
        raw_reports=make_raw_rows(
            [
                record | {"safetyreportid": safety_report_id}
                for safety_report_id in ("r1", "new")
            ]
        ),
        **make_store_rows(
            [
                {
                    "drugs": [("velorine", "1"), ("zinc", "2")],
                    "terms": ["Rash"],
                    "serious": True,
                }
            ]
        ),
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            profiles.refresh_one_drug(spark, data.folder, out=str(tmp_path))
        )
    ] == [
        ("comeds", "zinc", 1, 1),
        ("kpis", "death_reports", 0, 0),
        ("kpis", "serious_reports", 1, 1),
        ("kpis", "total_reports", 1, 2),
        ("reactions", "Cough", None, 1),
        ("reactions", "Rash", 1, 1),
        ("timeline", "2024-04-01", None, 1),
    ]
    (profile_path,) = tmp_path.glob("profiles/*/slug=velor/*.json")
    assert json.loads(profile_path.read_text())["kpis"]["total_reports"] == 2
    assert profiles.refresh_one_drug(
        spark, data.folder, "velor", slug="Velor"
    ).isEmpty()


def test_star_schema_preserves_keys_avoids_duplicates_and_detects_broken_references(
    spark, odd, tmp_path
):
    tables = Tables(spark, odd.folder)
    star = StarSchema(spark, str(tmp_path))

    def get_row_counts():
        folders = (
            star.path(folder)
            for table in STAR_SCHEMAS
            for folder in star.current().folders[table]
        )
        return Counter(
            repr(row) for folder in folders for row in pq.read_table(folder).to_pylist()
        )

    star.extend(tables.replacing(reports=tables.reports.where("report_id < 30")))
    initial_counts = get_row_counts()
    star.extend(tables)
    assert initial_counts < get_row_counts() and max(get_row_counts().values()) == 1
    star.publish(
        star.current().without("dim_drug", star.current().folders["dim_drug"][0])
    )
    assert [rule for rule, _ in collect_sorted_tuples(star.violations())] == [
        "link from report_drugs to dim_drug"
    ]


def test_period_and_id_lookups_prune_year_partitions(spark, make_data, tmp_path):
    case = {"patients": [{}], "drugs": [("velorine", "1")], "terms": ["Rash"]}
    data = make_data(
        **make_store_rows(
            [case | {"receipt_date": date(year, 6, 1)} for year in (2020, 2021)]
        )
    )
    files = CaseFiles(spark, str(tmp_path))
    files.write(Tables(spark, data.folder))
    # Corrupt the 2020 partition so that any query that reads it fails.
    for file in tmp_path.glob("*/year=2020/*.parquet"):
        file.write_bytes(b"ruined")
    ids_df = spark.createDataFrame([("r2",)], "safety_report_id string")
    for result_df in (
        files.in_period(date(2021, 1, 1), date(2021, 6, 1)),
        files.with_ids(ids_df),
    ):
        assert [
            (row["safety_report_id"], len(row["drugs"]))
            for row in collect_dicts(result_df)
        ] == [("r2", 1)]
