"""Integration tests for the store: atomic commits, recovery, maintenance and reads."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from casewatch.operators.loading import Load, StagedLoad
from casewatch.plans import cleaning, dashboard, quality
from casewatch.plans.sql import load_statements
from casewatch.schemas import REPORT_TABLES, SCHEMAS, STORE_TABLES
from casewatch.sources import results
from casewatch.sources.store import Store
from casewatch.sources.tables import Tables
from casewatch.sources.versions import ConcurrentWriteError
from tests.support import feed_model as model
from tests.support.datasets import (
    assert_same_rows,
    only,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.samples import make_raw_rows, make_store_rows
from tests.support.stores import (
    assert_store_integrity,
    get_store_contents,
    get_record_contents,
    read_store,
)

OVERFLOW_AGE_PATIENT = {"patientonsetage": "12345"}

# Two batches covering every load outcome. Each record is annotated with its expected outcome.
SCENARIO = make_raw_rows(
    [
        {"safetyreportid": "a", "patient": {"drug": [{}, {}]}},  # new
        {"safetyreportid": "a"},  # duplicate within the batch
        {"patient": None},  # missing ID, which is checked first
        {"safetyreportid": "b", "primarysource": None},  # malformed
        {
            "safetyreportid": "b"
        },  # new, because malformed records are excluded from deduplication
        {"safetyreportid": "c", "patient": OVERFLOW_AGE_PATIENT},  # overflow
        {
            "safetyreportid": "c"
        },  # duplicate, because deduplication within a batch includes overflow records
        {"safetyreportid": "d"},  # new
        {"safetyreportid": "e", "patient": {"drug": {}, "reaction": {}}},  # new
        {
            "safetyreportid": "f",
            "patient": {"drug": [{"openfda": {"generic_name": []}}]},
        },  # malformed
        7,  # not a JSON object
    ],
    [
        {
            "safetyreportid": "a",
            "patient": OVERFLOW_AGE_PATIENT,
        },  # already stored, so not counted as an overflow
        {"safetyreportid": "c"},  # new
    ],
)


@pytest.fixture
def feed(spark, make_data):
    return Tables(spark, make_data(raw_reports=SCENARIO).folder).raw_reports


def get_run_statuses(store):
    return [
        status
        for (status,) in collect_sorted_tuples(store.audit_log().select("status"))
    ]


def assert_scenario_loaded(spark, store):
    written = read_store(spark, store.root)
    records = [
        model.Record(record_id, batch_id, payload)
        for record_id, batch_id, _, payload in SCENARIO
    ]
    assert get_store_contents(written) == get_record_contents(model.loaded(records))
    assert_store_integrity(written)


def test_load_counts_every_outcome(spark, feed):
    load = Load(Store(spark), feed).run()
    counts_df = load.runs().select(
        "batch_id", "rows_extracted", "rows_loaded", "rows_skipped", "rows_errored"
    )
    assert collect_sorted_tuples(counts_df) == [(0, 11, 4, 3, 4), (1, 2, 1, 1, 0)]
    assert load.totals() == {"loaded": 5, "skipped": 4, "errors": 4}
    assert (
        quality.check_integrity(spark, load.store.root)
        .where("violations > 0")
        .isEmpty()
    )
    assert collect_sorted_tuples(
        quality.reconcile_runs(spark, load.store.root).select("verdict")
    ) == [("ok",), ("ok",)]


def test_interrupted_load_exposes_no_rows_and_restart_reuses_staged_tables(
    spark, feed, tmp_path
):
    store = Store(spark, str(tmp_path)).reset()
    staged_path = Load(store, feed, name="july").start().write("drugs")
    assert get_run_statuses(store) == ["started"] * 2
    assert not any(read_store(spark, store.root)[table] for table in REPORT_TABLES)

    Load(Store(spark, str(tmp_path)), feed, name="july").run()
    assert get_run_statuses(store) == ["complete"] * 2
    assert store.current().folders["drugs"][-1].startswith(staged_path)
    assert_scenario_loaded(spark, store)

    version = store.current()
    Load(store, feed, name="july").run()
    assert store.current() == version


def test_failed_write_is_logged_and_can_be_retried_after_compaction(
    spark, feed, monkeypatch
):
    store = Store(spark).reset()
    original_write = StagedLoad.write

    def failing_write(load, table):
        if table == "reactions":
            raise OSError("disk full")
        return original_write(load, table)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(StagedLoad, "write", failing_write)
        Load(store, feed, name="july").run()
    assert (
        collect_sorted_tuples(store.audit_log().select("status", "error_message"))
        == [("error", "OSError: disk full")] * 2
    )
    assert store.tables().reports.isEmpty()

    store.compact()
    Load(store, feed, name="july").run()
    assert (
        collect_sorted_tuples(store.audit_log().select("status", "error_message"))
        == [("complete", None)] * 2
    )
    assert_scenario_loaded(spark, store)


def test_conflicting_load_is_rejected_and_reevaluated_on_retry(spark, feed):
    store = Store(spark).reset()
    stale_load = Load(store, feed, name="slow").start()
    Load(store, feed).run()
    with pytest.raises(ConcurrentWriteError):
        stale_load.finish()
    assert Load(store, feed, name="slow").run().totals()["loaded"] == 0
    assert_scenario_loaded(spark, store)


def test_reset_empties_tables_and_preserves_schemas_and_reader_snapshots(
    spark, odd, tmp_path
):
    store = Store(spark, str(tmp_path)).or_working_copy(Tables(spark, odd.folder))
    snapshot = store.tables()
    empty_tables = store.reset().reset().tables()
    for table in STORE_TABLES:
        df = spark.read.parquet(*empty_tables.locations(table))
        assert df.dtypes == list(SCHEMAS[table].items())
        assert df.isEmpty()
    assert snapshot.drugs.count() == len(odd["drugs"])
    assert collect_sorted_tuples(dashboard.kpis_overall(spark, store.root)) == [
        (0, 0, 0, None, 0)
    ]


def test_compaction_preserves_rows_and_makes_store_relocatable(spark, odd, tmp_path):
    tables = Tables(spark, odd.folder)
    store = Store(spark, str(tmp_path / "here")).or_working_copy(tables)
    Load(store, tables.raw_reports).run()
    before = read_store(spark, store.root)
    runs = collect_dicts(store.audit_log())
    rejects = collect_dicts(store.rejects())
    store.compact()
    assert {len(folders) for folders in store.current().folders.values()} == {1}

    moved_store = Store(spark, str(Path(store.root).rename(tmp_path / "there")))
    for table in REPORT_TABLES:
        assert_same_rows(read_store(spark, moved_store.root)[table], before[table])
    assert_same_rows(collect_dicts(moved_store.audit_log()), runs)
    assert_same_rows(collect_dicts(moved_store.rejects()), rejects)


def test_integrity_check_counts_key_violations(spark, make_data):
    tables = make_store_rows(
        [
            {
                "safety_report_id": "same",
                "drugs": [{"report_id": None}, {"report_id": 9, "drug_id": 1}],
            }
        ]
        * 2
    )
    data = make_data(
        etl_runs=[{"etl_run_id": 1}, {"etl_run_id": 1, "status": "complete"}], **tables
    )
    rows = collect_dicts(quality.check_integrity(spark, data.folder))
    assert_same_rows(rows, data.sql(load_statements()["check_integrity"]))
    assert sum(row["violations"] > 0 for row in rows) == 7


def test_keyed_table_keeps_latest_rows_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(results, "COMPACT_AFTER", 2)
    table = results.KeyedTable(
        spark, str(tmp_path), {"id": "bigint", "value": "int"}, "id"
    )
    for sequence in (0, 1, 2, 1, 3):
        table.apply(
            spark.range(sequence, 5).selectExpr("id", f"{sequence} AS value"), sequence
        )
    assert collect_sorted_tuples(table.rows()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    assert len(table.current().folders["rows"]) == 2


def test_job_does_not_overwrite_existing_output(spark, odd, tmp_path):
    output_path = str(tmp_path / "quarantine")
    rows = collect_dicts(cleaning.quarantine_errors(spark, odd.folder, output_path))
    with pytest.raises(AnalysisException, match="already exists"):
        cleaning.quarantine_errors(spark, odd.folder, output_path)
    assert_same_rows(pq.read_table(output_path).to_pylist(), rows)


def test_table_resolves_to_first_directory_containing_it(spark, odd):
    tables = Tables(spark, Store(spark).reset().root, odd.folder)
    assert (tables.reports.count(), tables.watchlist.count()) == (
        0,
        len(odd["watchlist"]),
    )


def test_reference_tables_have_defaults_and_other_tables_are_required(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    assert only(collect_dicts(tables.watchlist), "slug")[0] == {"slug": "adderall"}
    assert tables.search_targets.count() == 11
    with pytest.raises(FileNotFoundError, match="no table drugs"):
        tables["drugs"]
