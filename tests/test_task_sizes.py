"""Work that multiplies a report's rows is cut into tasks by rows, and shuffles them before they multiply."""

from collections import Counter

import pytest

from casewatch.operators import cohorts, pairing, syndromes
from casewatch.plans import cases, profiles
from casewatch.plans.sql import load_statements
from casewatch.sources.scratch import materialize_lookup, materialize
from casewatch.sources.tables import Tables
from tests.support.datasets import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("job", "module"),
    [
        (cases.build_star_schema, cases),
        (profiles.profiles_for_all_generics, profiles),
    ],
)
def test_many_rows_are_paired_in_many_tasks_with_the_same_result(
    spark, odd, monkeypatch, job, module
):
    def measuring(*sides, **options):
        paired = pairing.pair_in_reports(*sides, **options)
        tasks.append(paired.selectExpr("spark_partition_id()").distinct().count())
        return paired

    tasks, session = [], spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        pairing, "TASK_ROWS", (len(odd["drugs"]) + len(odd["reactions"])) // 30
    )
    monkeypatch.setattr(module, "pair_in_reports", measuring)
    assert_same_rows(
        collect_dicts(job(session, odd.folder)),
        odd.sql(load_statements()[job.__name__]),
    )
    assert min(tasks) > 2 * spark.sparkContext.defaultParallelism


def test_the_syndromes_of_reports_take_one_shuffle(spark):
    listed = spark.range(4).selectExpr(
        "id DIV 2 AS report_id", "string(id % 2) AS reaction_term"
    )
    rows = [("0", "a", 0.5), ("0", "b", 0.5), ("1", "b", 1.0)]
    shares = materialize_lookup(
        spark.createDataFrame(
            rows, "reaction_term string, syndrome string, share double"
        )
    )
    mixes = syndromes.compute_report_shares(listed, shares)
    plan = mixes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") > plan.index("BroadcastHashJoin")
    assert collect_sorted_tuples(mixes) == [
        (0, "a", 0.25),
        (0, "b", 0.75),
        (1, "a", 0.25),
        (1, "b", 0.75),
    ]


def get_executed_plan(frame):
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString()


def max_rows_per_task(frame):
    return max(
        Counter(
            row["task"]
            for row in collect_dicts(
                frame.selectExpr("*", "spark_partition_id() AS task")
            )
        ).values()
    )


@pytest.mark.parametrize("repeats", ["keep", "drop", "count"])
@pytest.mark.parametrize("task_rows", [100, 1000])
def test_more_rows_than_a_task_takes_are_paired_without_a_broadcast(
    spark, monkeypatch, repeats, task_rows
):
    monkeypatch.setattr(pairing, "TASK_ROWS", task_rows)
    reports = spark.range(600).toDF("report_id")
    left, right = (
        reports.selectExpr("*", f"report_id % 7 AS {name}") for name in ("name", "term")
    )
    paired = pairing.pair_in_reports(reports, left, right, repeats=repeats)
    assert "Broadcast" not in get_executed_plan(paired)
    assert paired.count() == 600


@pytest.mark.parametrize("repeats", ["keep", "drop", "count"])
def test_only_the_rows_of_crowded_reports_are_set_aside(spark, monkeypatch, repeats):
    def storing(rows):
        stored = materialize(rows)
        set_aside.update(row["report_id"] for row in collect_dicts(stored))
        return stored

    set_aside = set()
    monkeypatch.setattr(pairing, "materialize", storing)
    monkeypatch.setattr(pairing, "CROWDED_ROWS", 10)
    monkeypatch.setattr(pairing, "SLICE_ROWS", 5)
    monkeypatch.setattr(pairing, "TASK_ROWS", 100)
    ids = [*range(70), 1, 5, None]
    usual = [(report, value) for report in [*range(72), None] for value in (0, 0, None)]
    left = usual + [(1, value) for value in range(20)]
    right = usual + [(2, 9)] * 20
    paired = pairing.pair_in_reports(
        spark.createDataFrame([(report,) for report in ids], "report_id long"),
        spark.createDataFrame(left, "report_id long, name int"),
        spark.createDataFrame(right, "report_id long, term int"),
        repeats=repeats,
    )
    expected = Counter()
    for (report, name), names in Counter(left).items():
        for (other, term), terms in Counter(right).items():
            if report is not None and report == other and report in ids:
                row = (
                    (report, name, term, names * terms)
                    if repeats == "count"
                    else (report, name, term)
                )
                expected[row] = ids.count(report) * (
                    names * terms if repeats == "keep" else 1
                )
    assert Counter(collect_sorted_tuples(paired)) == expected
    assert set_aside == (set() if repeats == "keep" else {1, 2})


def test_suspect_reports_are_found_in_bounded_tasks(spark, make_data, monkeypatch):
    monkeypatch.setattr(pairing, "TASK_ROWS", 100)
    drugs = [
        {"report_id": row // 2, "generic_name": "velorine", "drug_role": "1"}
        for row in range(1200)
    ]
    tables = Tables(
        spark,
        make_data(
            reports=[{"report_id": report} for report in range(590)], drugs=drugs
        ).folder,
    )
    suspects = cohorts.get_suspect_reports(tables.reports, tables.drugs).select(
        "report_id", "generic_name"
    )
    assert "Broadcast" not in get_executed_plan(suspects)
    assert max_rows_per_task(suspects) <= 100
    assert collect_sorted_tuples(suspects) == [
        (report, "velorine") for report in range(590)
    ]


def test_a_report_that_overfills_a_task_is_not_gathered_in_one(spark, monkeypatch):
    monkeypatch.setattr(pairing, "TASK_ROWS", 100)
    rows = spark.range(1200, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 0, id) AS report_id"
    )
    assert max_rows_per_task(pairing.repartition_if_large(rows)) <= 100


def test_patients_are_chosen_and_joined_in_bounded_tasks(spark, make_data, monkeypatch):
    monkeypatch.setattr(pairing, "TASK_ROWS", 100)
    patients = [
        {"patient_id": row, "report_id": row // 2, "sex": ("male", "female")[row % 2]}
        for row in range(1200)
    ]
    data = make_data(
        reports=[{"report_id": report} for report in range(601)], patients=patients
    )
    tables = Tables(spark, data.folder)
    joined = tables.reports.join(
        cohorts.deduplicate_patients(tables.patients), "report_id", "left"
    )
    assert "Broadcast" not in get_executed_plan(joined)
    assert max_rows_per_task(joined) <= 100
    assert collect_sorted_tuples(joined.select("report_id", "sex")) == [
        *((report, "male") for report in range(600)),
        (600, None),
    ]
