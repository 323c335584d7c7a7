"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and failures."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from casewatch.operators.records import STATUSES
from casewatch.plans.sql import load_statements
from casewatch.sources.store import Store
from casewatch.sources.tables import Tables
from casewatch.streaming import jobs, live
from casewatch.streaming.replay import Replay
from tests.support import feed_model as model
from tests.support.datasets import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.samples import NOON, make_raw_rows, make_store_rows
from tests.support.stores import (
    assert_store_integrity,
    get_store_contents,
    get_record_contents,
    read_store,
)


def appended_reports(data):
    stored_ids = model.stored_ids(data)
    return [
        record
        for record in model.first_record_per_id(model.raw_records(data))
        if record.id not in stored_ids
    ]


def expected_load(data):
    return [
        {
            "safety_report_id": r.id,
            "receipt_date": r.header["receipt_date"],
            "serious": r.header["serious"],
            "sex": r.patient["sex"],
            "drug_rows": len(r.drugs),
            "reaction_rows": len(r.reactions),
        }
        for r in appended_reports(data)
    ]


def expected_paging(data):
    states = {
        batch_id: model.paginate(responses)
        for batch_id, responses in model.group_by(
            data["response_pages"], lambda response: response["batch_id"]
        ).items()
    }
    return [
        {
            "batch_id": batch_id,
            "pages_kept": len(pages),
            "records": sum(map(len, pages)),
            "stopped_by": stop_reason,
        }
        for batch_id, (pages, stop_reason) in states.items()
    ]


def expected_health(data):
    records_by_hour = model.group_by(
        model.raw_records(data),
        lambda r: r.fetched_at.replace(minute=0, second=0, microsecond=0),
    )
    return [
        {"hour_start": hour, "records": len(records)}
        | {status: sum(r.status == status for r in records) for status in STATUSES}
        for hour, records in records_by_hour.items()
    ]


def expected_versions(data):
    expected = []
    for report_id, versions in model.group_by(
        (r for r in model.raw_records(data) if r.well_formed), lambda r: r.id
    ).items():
        latest = max(versions, key=lambda r: (r.news, r.record_id))
        fetch_times = [record.fetched_at for record in versions]
        expected.append(
            {
                "safety_report_id": report_id,
                "deliveries": len(versions),
                "first_seen": min(fetch_times),
                "last_seen": max(fetch_times),
                "latest_record_id": latest.record_id,
                "latest_receipt_date": latest.header["receipt_date"],
                "turned_serious": bool(
                    latest.header["serious"] and not versions[0].header["serious"]
                ),
            }
        )
    return expected


def expected_timeline(data):
    counts = Counter()
    slugs = [entry["slug"] for entry in data["watchlist"]]
    for record in model.first_record_per_id(model.raw_records(data)):
        if receipt_date := record.header["receipt_date"]:
            quarter = date(
                receipt_date.year, receipt_date.month - (receipt_date.month - 1) % 3, 1
            )
            counts.update(
                {(slug, quarter): record.suspect_rows(slug) for slug in slugs}
            )
    return [
        {"slug": slug, "quarter": quarter, "n": n}
        for (slug, quarter), n in counts.items()
        if n
    ]


def expected_alerts(data):
    return data.sql("""
        SELECT DISTINCT slug, safety_report_id, receipt_date, reporter_country
        FROM reports r JOIN drugs d USING (report_id)
        JOIN watchlist ON contains(lower(generic_name), lower(slug)) OR contains(lower(medicinal_product), lower(slug))
        WHERE serious_death AND drug_role = '1'
          AND abs(epoch_us(d.created_at) - epoch_us(r.created_at)) <= 3600000000""")


EXPECTED = {
    jobs.stream_load: expected_load,
    jobs.stream_page_intake: expected_paging,
    jobs.stream_intake_health: expected_health,
    jobs.stream_report_versions: expected_versions,
    jobs.stream_drug_kpis: lambda data: data.sql(load_statements()["kpis_by_drug"]),
    jobs.stream_quarterly_timeline: expected_timeline,
    jobs.stream_fatal_alerts: expected_alerts,
}


@pytest.fixture(scope="module")
def results(spark, data, odd):
    bound_jobs = {
        job: partial(job, instalments=5 if data is odd else 3) for job in EXPECTED
    }
    rows_by_job = data.run(spark, list(bound_jobs.values()))
    return lambda job: rows_by_job[bound_jobs[job]]


@pytest.mark.parametrize("job", EXPECTED)
def test_streaming_result_matches_batch_result(results, data, job):
    assert_same_rows(results(job), EXPECTED[job](data))


def run_with_crashes(replay, job):
    """Run the job, failing each micro-batch between the sink write and checkpoint commit so Spark redelivers it."""
    crashed_batch_ids = set()

    def crashing_sink(batch_df, batch_id):
        job.sink(batch_df, batch_id)
        if batch_id not in crashed_batch_ids:
            crashed_batch_ids.add(batch_id)
            raise RuntimeError("power cut")

    class RestartingJob:
        result = staticmethod(job.result)

        def catch_up(self):
            with pytest.raises(StreamingQueryException, match="power cut"):
                replace(job, sink=crashing_sink).catch_up()
            job.catch_up()

    return replay.run(RestartingJob())


def test_redelivered_micro_batch_is_counted_once(spark, odd):
    tables = Tables(spark, odd.folder)
    replay = Replay(tables, ["raw_reports"], instalments=2)
    job = live.quarterly_timeline(
        replay.stream("raw_reports"), tables.watchlist, replay.root
    )
    assert_same_rows(
        collect_dicts(run_with_crashes(replay, job)), expected_timeline(odd)
    )


def test_redelivered_micro_batch_is_loaded_and_audited_once(spark, odd):
    tables = Tables(spark, odd.folder)
    replay = Replay(tables, ["raw_reports"], instalments=2)
    store = Store(spark).or_working_copy(tables)
    run_with_crashes(
        replay, live.load_reports(replay.stream("raw_reports"), store, replay.root)
    )
    written = read_store(spark, store.root)
    assert get_store_contents(written) == get_store_contents(odd) | get_record_contents(
        appended_reports(odd)
    )
    assert sum(
        run["rows_extracted"] for run in written["etl_runs"] if run.get("load_name")
    ) == len(odd["raw_reports"])
    assert_store_integrity(written, odd)


@pytest.mark.parametrize("order", [("reports", "drugs"), ("drugs", "reports")])
def test_alerts_are_not_dropped_when_one_stream_lags(spark, make_data, order):
    def make_fatal_report(day_offset):
        created_at = NOON + timedelta(days=day_offset)
        drugs = [
            {
                "generic_name": "velorine",
                "drug_role": "1",
                "created_at": created_at + timedelta(hours=h),
            }
            for h in (-1, 1)
        ]
        return {"serious_death": True, "created_at": created_at, "drugs": drugs}

    tables = Tables(
        spark,
        make_data(
            watchlist=[(0, "velor", None)],
            **make_store_rows(
                [make_fatal_report(0), make_fatal_report(9), make_fatal_report(30)]
            ),
        ).folder,
    )
    replay = Replay(tables, order)
    job = live.fatal_alerts(
        replay.stream("reports"), replay.stream("drugs"), tables.watchlist, replay.root
    )
    cutoff = f"TIMESTAMP '{NOON + timedelta(days=9)}'"
    for table in order:
        for predicate in (f"created_at <= {cutoff}", f"created_at > {cutoff}"):
            tables[table].where(predicate).write.mode("append").parquet(
                f"{replay.root}/landing/{table}"
            )
            job.catch_up()
    assert collect_sorted_tuples(job.result().select("slug", "safety_report_id")) == [
        ("velor", "r1"),
        ("velor", "r2"),
        ("velor", "r3"),
    ]


def test_stream_with_new_checkpoint_is_not_treated_as_redelivery(spark, make_data):
    store = Store(spark)
    for report_id in ("a", "b"):
        tables = Tables(
            spark,
            make_data(
                raw_reports=make_raw_rows([{"safetyreportid": report_id}])
            ).folder,
        )
        replay = Replay(tables, ["raw_reports"], instalments=1)
        stored_df = replay.run(
            live.load_reports(replay.stream("raw_reports"), store, replay.root)
        )
    assert collect_sorted_tuples(stored_df.select("safety_report_id")) == [
        ("a",),
        ("b",),
    ]
