"""Tests that update cost scales with the size of the change and that long-running state stays bounded."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from casewatch.operators import itemsets
from casewatch.operators.admission import first_batch_wins, newest_wins
from casewatch.operators.loading import Load
from casewatch.plans import quality
from casewatch.schemas import REPORT_TABLES, STORE_TABLES
from casewatch.sources import parts, results, versions
from casewatch.sources.archive import Archive
from casewatch.sources.store import Store
from casewatch.sources.tables import Tables
from casewatch.streaming import live
from casewatch.streaming.replay import Replay
from tests.support.datasets import Dataset, collect_sorted_tuples
from tests.support.samples import NOON, make_store_rows
from tests.support.stores import assert_store_integrity, get_store_contents, read_store


@pytest.fixture(scope="module")
def filled(tmp_path_factory):
    store_rows = make_store_rows(
        [{"patients": [{}], "drugs": [("velorine", "1")], "terms": ["Rash"]}] * 5000
    )
    return Dataset.write(tmp_path_factory.mktemp("filled"), **store_rows)


def records(spark, *payloads):
    rows = [(0, *row) for row in enumerate(payloads)]
    return spark.createDataFrame(rows, "batch_id long, record_id long, payload string")


def ids(spark, *safety_report_ids):
    return spark.createDataFrame(zip(safety_report_ids), "safety_report_id string")


def test_followup_and_withdrawal_rewrite_only_affected_partitions(spark, filled):
    store = Store(spark).or_working_copy(Tables(spark, filled.folder))
    store.compact()
    initial_version = store.current()
    Load(
        store,
        records(spark, '{"safetyreportid":"r7","receiptdate":"20250101"}'),
        rule=newest_wins,
    ).run()
    followup_version = store.current()
    store.withdraw(ids(spark, "r4999", None), lasting=True)
    for table in REPORT_TABLES:
        lowest, middle, highest = sorted(
            initial_version.folders[table], key=parts.first_id
        )
        assert set(initial_version.folders[table]) - set(
            followup_version.folders[table]
        ) == {lowest}
        assert set(followup_version.folders[table]) - set(
            store.current().folders[table]
        ) == {highest}
        assert pq.read_table(store.path(middle))["report_id"].to_pylist() == list(
            range(1667, 3334)
        )

    reload_result = Load(store, records(spark, '{"safetyreportid":"r4999"}')).run()
    assert reload_result.totals() == {"loaded": 0, "skipped": 1, "errors": 0}
    store_rows = read_store(spark, store.root)
    before = get_store_contents(filled)
    after = get_store_contents(store_rows)
    assert {report for report in before if before[report] != after.get(report)} == {
        "r7",
        "r4999",
    }
    assert_store_integrity(store_rows, filled)


def test_small_feed_does_not_shuffle_stored_ids(spark, filled, capsys):
    def rule_spy(incoming, stored):
        stored.explain()
        return first_batch_wins(incoming, stored)

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session).or_working_copy(Tables(session, filled.folder))
    Load(store, records(session, '{"safetyreportid":"r7"}'), rule=rule_spy).start()
    plan = capsys.readouterr().out
    assert (
        re.search("BroadcastHashJoin.*LeftSemi", plan)
        and "hashpartitioning" not in plan
    )


def test_partition_count_grows_with_square_root_of_store_size():
    partition_sizes = {}
    for load_id in range(20_000):
        partition_sizes[load_id] = 50
        for merge_group in parts.find_mergeable_partitions(partition_sizes):
            partition_sizes[merge_group[0]] = sum(
                partition_sizes.pop(first_id) for first_id in merge_group
            )
    assert (
        sum(partition_sizes.values()) == 1_000_000
        and len(partition_sizes) <= 2 * 1000 / 32
    )


def test_count_table_deduplicates_keys_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_SMALL_FOLDERS", 2)
    monkeypatch.setattr(results, "COMPACT_AFTER", 2)
    table = results.CountTable(spark, str(tmp_path), {"odd": "bigint"}, ["n"])
    for end in (3, 3, 8, 2, 9):
        table.count_new(
            spark.range(end),
            lambda new_df: new_df.selectExpr("id % 2 AS odd", "1L AS n"),
        )
        assert max(map(len, table.current().folders.values())) <= 2
    assert collect_sorted_tuples(table.rows()) == [(0, 5), (1, 4)]


def test_current_archive_version_excludes_superseded_generations(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    for index, brand in enumerate("abb"):
        archive.write(
            spark.range(1).selectExpr(
                f"'{brand}' AS brand", "id AS record_id", f"'{index}' AS payload"
            )
        )
    assert (
        len(
            versions.VersionedTables(spark, archive.root)
            .current()
            .folders["generations"]
        )
        == 2
    )
    assert collect_sorted_tuples(archive.read()) == [("a", 0, "0"), ("b", 0, "2")]


def test_optimizer_eliminates_join_with_empty_table(spark, tmp_path):
    empty_df = versions.VersionedTables(spark, str(tmp_path)).read([], {"id": "bigint"})
    result_df = spark.range(2).selectExpr("nullif(id, 0) AS id").subtract(empty_df)
    assert "Join" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_tuples(result_df) == [(None,), (1,)]


def test_integrity_check_scans_each_table_once(spark, filled):
    plan = (
        quality.check_integrity(spark, filled.folder)
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    assert plan.count("FileScan") == len(STORE_TABLES)


def test_large_basket_itemsets_are_distributed_across_tasks(spark, monkeypatch):
    def materialize_spy(df):
        if "item_2" in df.columns:
            task_counts_df = (
                df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
            )
            partition_sizes.extend(
                size for _, size in collect_sorted_tuples(task_counts_df)
            )
        return original_materialize(df)

    partition_sizes = []
    original_materialize = itemsets.materialize
    monkeypatch.setattr(itemsets, "materialize", materialize_spy)
    monkeypatch.setattr(itemsets, "SLICE_ITEMS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    itemsets_df = itemsets.find_frequent_itemsets(
        session.range(60).selectExpr("0 AS basket", "id AS item"), 1, 3
    )
    assert itemsets_df.count() == 60 * 59 // 2 + 60 * 59 * 58 // 6
    assert max(partition_sizes) / sum(partition_sizes) < 0.35


def test_fatal_alerts_deduplicate_drug_rows_in_streaming_state(spark, make_data):
    late_drug = {
        "generic_name": "velorine",
        "drug_role": "1",
        "created_at": NOON + timedelta(minutes=30),
    }
    store_rows = make_store_rows(
        [{"serious_death": True, "drugs": [("velorine", "1"), late_drug] * 5000}]
    )
    tables = Tables(
        spark, make_data(watchlist=[(0, "velor", None)], **store_rows).folder
    )
    replay = Replay(tables, [])
    job = live.fatal_alerts(
        replay.stream("reports"), replay.stream("drugs"), tables.watchlist, replay.root
    )
    for table in ("reports", "drugs"):
        tables[table].write.mode("append").parquet(f"{replay.root}/landing/{table}")
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert max(state.numRowsTotal for state in query.lastProgress.stateOperators) <= 3
    assert collect_sorted_tuples(job.result().select("slug", "safety_report_id")) == [
        ("velor", "r1")
    ]


def test_withdrawal_avoids_shuffle_and_records_partition_stats(
    spark, filled, monkeypatch
):
    def parquet_spy(writer, path):
        if "first_id" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    store = Store(spark).or_working_copy(Tables(spark, filled.folder))
    store.compact()
    plans = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    store.withdraw(ids(spark, "r7", "r2500", "r4999"))
    assert len(plans) == len(REPORT_TABLES) and not any(
        "hashpartitioning" in plan for plan in plans
    )
    assert set(store.current().folders["drugs"]) <= set(
        store.current().notes["measured_folders"]
    )
    assert get_store_contents(filled).keys() - get_store_contents(
        read_store(spark, store.root)
    ).keys() == {"r7", "r2500", "r4999"}


def test_each_micro_batch_of_sorted_feed_uses_all_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    task_counts = []
    feed_df = spark.range(900, numPartitions=num_cores).selectExpr(
        "id AS record_id", "'{}' AS payload"
    )
    feed_df.write.parquet(f"{tmp_path}/raw_reports.parquet")
    replay = Replay(Tables(spark, str(tmp_path)), ["raw_reports"])

    def record_task_count(batch_df, batch_id):
        task_counts.append(
            batch_df.selectExpr("spark_partition_id()").distinct().count()
        )

    replay.run(
        live.LiveJob(
            replay.stream("raw_reports"),
            record_task_count,
            lambda: feed_df,
            replay.root,
            "append",
        )
    )
    assert task_counts == [num_cores] * 3
