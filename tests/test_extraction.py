"""Tests for pagination, search and archiving."""

import json
from itertools import combinations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter

from casewatch.operators.loading import Load
from casewatch.operators.search import search_records
from casewatch.plans import extraction
from casewatch.sources.archive import Archive
from casewatch.sources.dumps import read_dumps
from casewatch.sources.store import Store
from casewatch.sources.tables import Tables
from casewatch.sources.versions import Version, VersionedTables
from tests.support import feed_model as model
from tests.support.datasets import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.samples import NOON, make_raw_rows

JOBS = [
    extraction.scan_response_pages,
    extraction.extract_to_archive,
    extraction.extract_targets,
    extraction.replay_archive,
    extraction.target_overlap,
]


@pytest.fixture(scope="module")
def results(spark, data):
    return data.run(spark, JOBS)


def with_parsed_json(rows, column):
    return [row | {column: model.parse_json(row[column])} for row in rows]


def test_scan_response_pages_preserves_record_values(results, data):
    responses = {
        (r["batch_id"], r["page_no"], r["attempt"]): r for r in data["response_pages"]
    }
    expected = [
        {
            "batch_id": batch_id,
            "page_no": page_no,
            "attempt": attempt,
            "pos": pos,
            "is_object": isinstance(value, dict),
            "safety_report_id": model.Record(0, 0, model.serialize_json(value)).id,
            "record": value,
        }
        for (batch_id, page_no, attempt), response in responses.items()
        for pos, value in enumerate(model.get_page_results(response))
    ]
    assert_same_rows(
        with_parsed_json(results[extraction.scan_response_pages], "record"), expected
    )


def test_pagination(results, data):
    batches = model.paged_batches(data)
    expected = [
        {
            "batch_id": batch["batch_id"],
            "brand": batch["brand"],
            "pages_kept": len(batch["pages"]),
            "records": len(batch["records"]),
            "archived": not any(
                other["brand"] == batch["brand"]
                and other["batch_id"] > batch["batch_id"]
                for other in batches
            ),
        }
        for batch in batches
    ]
    assert_same_rows(results[extraction.extract_to_archive], expected)


def test_search(results, data):
    records, expected = model.raw_records(data), []
    for target in data["search_targets"]:
        match_results = [
            (
                r,
                r.is_found("brand_name", target["brand"]),
                r.is_found("generic_name", target["generic"]),
            )
            for r in records
        ]
        expected += [
            {
                "target_id": target["target_id"],
                "record_id": r.record_id,
                "pos": pos,
                "by_brand": by_brand,
                "by_generic": by_generic,
            }
            for pos, (r, by_brand, by_generic) in enumerate(
                match for match in match_results if match[1] or match[2]
            )
        ]
    assert_same_rows(results[extraction.extract_targets], expected)


def test_replay_returns_every_json_payload_in_order(results, data):
    json_records = [
        record
        for record in model.raw_records(data)
        if record.document is not model.NOT_JSON
    ]
    expected = [
        {
            "batch_id": batch_id,
            "pos": pos,
            "safety_report_id": r.id,
            "well_formed": r.well_formed,
            "record": r.document,
        }
        for batch_id, batch in model.group_by(
            json_records, lambda record: record.batch_id
        ).items()
        for pos, r in enumerate(batch)
    ]
    assert_same_rows(
        with_parsed_json(results[extraction.replay_archive], "record"), expected
    )


def test_target_overlap(results, data):
    target_by_batch = {
        batch["batch_id"]: batch["target_id"] for batch in data["extract_batches"]
    }
    eligible_records = [
        r
        for r in model.raw_records(data)
        if r.id is not None and r.batch_id in target_by_batch
    ]
    ids_by_target = {
        target_id: {r.id for r in records}
        for target_id, records in model.group_by(
            eligible_records, lambda r: target_by_batch[r.batch_id]
        ).items()
    }
    expected = [
        {
            "target_a": a,
            "target_b": b,
            "ids_a": len(ids_by_target[a]),
            "ids_b": len(ids_by_target[b]),
            "shared_ids": len(ids_by_target[a] & ids_by_target[b]),
            "jaccard": len(ids_by_target[a] & ids_by_target[b])
            / len(ids_by_target[a] | ids_by_target[b]),
        }
        for a, b in combinations(sorted(ids_by_target), 2)
        if ids_by_target[a] & ids_by_target[b]
    ]
    assert_same_rows(results[extraction.target_overlap], expected)


def test_archive_contains_latest_batch_per_brand(spark, odd, tmp_path):
    extraction.extract_to_archive(spark, odd.folder, out=str(tmp_path))
    latest_batches = {
        batch["brand"]: batch
        for batch in sorted(model.paged_batches(odd), key=lambda b: b["batch_id"])
    }
    expected = [
        {"brand": brand, "pos": r.record_id, "payload": r.document}
        for brand in latest_batches
        for r in latest_batches[brand]["records"]
    ]
    assert expected
    assert_same_rows(
        with_parsed_json(
            collect_dicts(Archive(spark, str(tmp_path)).read()), "payload"
        ),
        expected,
    )


def test_pagination_stops_on_empty_page_but_not_on_partial_page(spark, make_data):
    page_sizes = {1: [100, 40, 100], 2: [100, 0, 100], 3: [100] * 12}
    data = make_data(
        search_targets=[(1, "main", "velor", "velorine")],
        extract_batches=[(batch_id, 1, "pages", NOON) for batch_id in page_sizes],
        response_pages=[
            (batch_id, page_no, 1, 200, NOON, json.dumps({"results": [{}] * size}))
            for batch_id in page_sizes
            for page_no, size in enumerate(page_sizes[batch_id])
        ],
    )
    counts_df = extraction.extract_to_archive(spark, data.folder).select(
        "batch_id", "records"
    )
    assert collect_sorted_tuples(counts_df) == [(1, 240), (2, 100), (3, 1000)]


def test_archive_write_overwrites_only_specified_brands(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(
            list(rows), "brand string, record_id long, payload string"
        )

    archive = Archive(spark, str(tmp_path))
    assert archive.read().isEmpty()
    archive.write(
        make_df(
            ("a", 1, "1"),
            ("a", 2, "2"),
            ("", 1, "3"),
            ("é/=%", 1, "4"),
            ("gone", 1, "5"),
        ),
        file_bytes=1,
    )
    archive.write(make_df(("a", 9, '"new"')), keys=make_df(("gone", 0, "")))
    assert collect_sorted_tuples(archive.read()) == [
        ("", 0, "3"),
        ("a", 0, '"new"'),
        ("é/=%", 0, "4"),
    ]


def test_large_batch_is_split_into_json_array_files(spark, tmp_path):
    df = spark.range(500).selectExpr(
        "7L AS batch_id", "id * 1000 AS record_id", "CAST(id AS string) AS payload"
    )
    archive = Archive(spark, str(tmp_path), key="batch_id")
    archive.write(df, file_bytes=200)
    arrays = sorted(json.loads(file.read_text()) for file in tmp_path.rglob("part-*"))
    assert len(arrays) == 7
    assert sum(arrays, []) == list(range(500))
    assert collect_sorted_tuples(archive.read()) == [
        (7, pos, str(pos)) for pos in range(500)
    ]


def test_external_dumps_load_in_filename_order(spark, tmp_path):
    (tmp_path / "b page.json").write_text(
        json.dumps({"results": [{"safetyreportid": "x"}, {"safetyreportid": "y"}]})
    )
    (tmp_path / "a.json").write_text(
        json.dumps([7, {"safetyreportid": "x", "serious": 1}], indent=2)
    )
    records_df, batches_df = read_dumps(spark, str(tmp_path))
    load = Load(Store(spark), records_df, batches=batches_df).run()
    assert collect_sorted_tuples(load.runs().select("drug_name")) == [
        ("a",),
        ("b page",),
    ]
    assert load.totals() == {"loaded": 2, "skipped": 1, "errors": 1}
    assert collect_sorted_tuples(
        load.store.tables().reports.select("safety_report_id", "serious")
    ) == [("x", True), ("y", None)]

    (tmp_path / "c.json").write_text("[{}, {")
    with pytest.raises(
        SparkRuntimeException, match=r"no JSON list of records in .*c\.json"
    ):
        read_dumps(spark, str(tmp_path))


def test_search_matches_whole_words_within_one_name_and_supports_require_both(
    spark, make_data
):
    def make_record(**openfda_fields):
        return {
            "patient": {
                "drug": [{"openfda": openfda_fields, "medicinalproduct": "VELOR XR"}]
            }
        }

    data = make_data(
        search_targets=[(1, "main", "velor xr", "velorine")],
        raw_reports=make_raw_rows(
            [
                make_record(brand_name=["NEW VELOR-XR 5"], generic_name=["VELORINE"]),
                make_record(generic_name=["x", "Velorine sulfate"]),
                make_record(brand_name=["VELOR", "XR"], generic_name=["NORVELORINE"]),
                make_record(brand_name="VELOR XR"),
            ]
        ),
    )
    tables = Tables(spark, data.folder)
    match_either_df = search_records(tables.raw_reports, tables.search_targets)
    assert collect_sorted_tuples(match_either_df) == [
        (1, 0, True, True),
        (1, 1, False, True),
    ]
    match_both_df = search_records(
        tables.raw_reports, tables.search_targets, require_both=True
    )
    assert collect_sorted_tuples(match_both_df) == [(1, 0, True, True)]


def test_archive_write_shuffles_once_without_collect_list(spark, tmp_path, monkeypatch):
    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    plans, original_write = [], DataFrameWriter.text
    monkeypatch.setattr(DataFrameWriter, "text", capture_plan_and_write)
    df = spark.range(90).selectExpr(
        "'a' AS brand", "id DIV 3 * 9000 AS record_id", "string(id DIV 3) AS payload"
    )
    archive = Archive(spark, str(tmp_path))
    archive.write(df, file_bytes=50)
    (plan,) = plans
    assert plan.count("Exchange hashpartitioning") == 1 and "collect_list" not in plan
    assert collect_sorted_tuples(archive.read()) == [
        ("a", pos, str(pos // 3)) for pos in range(90)
    ]


def test_archive_writes_one_directory_and_one_file_per_batch(spark, tmp_path):
    df = spark.range(3).selectExpr(
        "id AS batch_id", "id AS record_id", "'{}' AS payload"
    )
    Archive(spark, str(tmp_path), key="batch_id").write(df)
    assert len(list(tmp_path.glob("generation=*/shard=*/**/*"))) == 6


def test_archive_reads_legacy_partition_per_key_layout(spark, tmp_path):
    for brand, first_pos in [
        ("a%252Cb", 0),
        ("a%252Cb", 1),
        ("__HIVE_DEFAULT_PARTITION__", 0),
        ("c", 0),
    ]:
        partition_dir = (
            tmp_path
            / f"generation=0000000001-a/shard=0/brand={brand}/first_pos={first_pos}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "part-0.txt").write_text(f"[{first_pos}]")
    VersionedTables(spark, str(tmp_path)).publish(
        Version(folders={"generations": ["generation=0000000001-a"]})
    )
    archive = Archive(spark, str(tmp_path))
    archive.write(
        spark.range(1).selectExpr(
            "explode(array('c', 'd +*,7')) AS brand", "id AS record_id", "'5' payload"
        )
    )
    legacy_rows = [("", 0, "0"), ("a,b", 0, "0"), ("a,b", 1, "1")]
    assert collect_sorted_tuples(archive.read()) == [
        *legacy_rows,
        ("c", 0, "5"),
        ("d +*,7", 0, "5"),
    ]
