"""Tests that the code paths for large or skewed data return the same rows and distribute hot keys across tasks."""

import random
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from casewatch.catalog import discover_jobs
from casewatch.operators import numbering, overlap, pairing
from casewatch.operators.similarity import fuzzy_match_names
from casewatch.plans import dashboard, duplicates
from casewatch.plans.sql import load_statements
from casewatch.sources import scratch
from casewatch.sources.tables import Tables
from tests.support.datasets import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.feed_model import connected_components

JOBS_WITH_LARGE_INPUT_PATH = [
    "case_line_listing",
    "comedication_edges",
    "comedication_neighborhood",
    "disproportionality_signals",
    "duplicate_case_clusters",
    "duplicate_case_pairs",
    "frequent_regimens",
    "interaction_signals",
    "reaction_heatmap",
    "resolve_misspelt_drugs",
    "watchlist_cohort",
    "watchlist_coverage",
]


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    """Yield a Spark session with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "BROADCAST_BYTES", 0)
        yield session


@pytest.fixture(scope="module")
def results(without_broadcasts, odd):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pairing, "CROWDED_ROWS", 2)
        patch.setattr(pairing, "SLICE_ROWS", 2)
        patch.setattr(overlap, "FAMILY_SETS", 1)
        return odd.run(
            without_broadcasts,
            [discover_jobs()[name] for name in JOBS_WITH_LARGE_INPUT_PATH],
        )


def get_final_plan(df, capsys):
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df):
    sizes = [
        size
        for _, size in collect_sorted_tuples(
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


def test_cohort_handles_large_watchlist_with_short_and_empty_slugs(
    spark, odd, make_data
):
    slugs = [
        "",
        "v",
        "ol ",
        "ゾ",
        "acid",
        *(f"unused {number}" for number in range(100)),
    ]
    data = make_data(
        watchlist=[(*entry, None) for entry in enumerate(slugs)],
        reports=odd["reports"],
        drugs=odd["drugs"],
    )
    assert_same_rows(
        collect_dicts(dashboard.watchlist_cohort(spark, data.folder)),
        data.sql(load_statements()["watchlist_cohort"]),
    )


def test_hot_key_pairs_are_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(pairing, "CROWDED_ROWS", 200)
    monkeypatch.setattr(pairing, "SLICE_ROWS", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    skewed_df = session.range(1800, numPartitions=1).selectExpr(
        "IF(id < 600, 0, id) AS key", "id"
    )
    joined_df = pairing.tiled_join(skewed_df, skewed_df.toDF("key", "other"), ["key"])
    assert joined_df.count() == joined_df.distinct().count() == 600 * 600 + 1200
    assert largest_task_share(joined_df) < 0.25
    assert (
        largest_task_share(
            pairing.generate_pairs_within_groups(skewed_df, ["key"], "id")
        )
        < 0.25
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(without_broadcasts, capsys):
    session = without_broadcasts.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = df.join(scratch.materialize_lookup(df.groupBy("key").count()), "key")
    assert "skew=true" in get_final_plan(
        joined_df.selectExpr("max(value)", "max(count)"), capsys
    )


@pytest.mark.parametrize("spacing", [1, 40_000, 2**50])
def test_running_totals_over_dense_and_sparse_keys(spark, spacing):
    rng = random.Random(spacing)
    rows = [
        (rng.choice("aab"), key * spacing, rng.randrange(9))
        for key in rng.sample(range(-3000, 3000), 500)
    ]
    df = spark.createDataFrame(rows, "team string, key long, size int")
    preceding_sizes = [
        [
            size
            for other_team, other_key, size in rows
            if other_team == team and other_key < key
        ]
        for team, key, _ in rows
    ]
    expected = sorted(
        (*row, len(sizes), sum(sizes)) for row, sizes in zip(rows, preceding_sizes)
    )
    assert (
        collect_sorted_tuples(
            numbering.with_running_totals(
                df, "team", "key", {"pos": "1", "total": "size"}
            )
        )
        == expected
    )


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def generate_keys(num_partitions):
        df = (
            spark.range(40_000)
            .repartition(num_partitions)
            .selectExpr("id", "int(id % 3 + 1) AS wanted")
        )
        slots_df = numbering.reserve_slots(df, "id", {"slot": "wanted"}).selectExpr(
            "*", "explode(sequence(0, wanted - 1)) AS pos"
        )
        return slots_df.selectExpr(
            "id", "pos", f"{numbering.surrogate_key('slot + pos', 100)} AS key"
        )

    assert collect_sorted_tuples(
        generate_keys(3).selectExpr("count(DISTINCT key) = count(*)", "min(key) > 100")
    ) == [(True, True)]
    assert generate_keys(3).exceptAll(generate_keys(7)).isEmpty()


@pytest.mark.parametrize(
    "third_term", ["'Cough'", "'own ' || report_id"], ids=["copies", "near copies"]
)
def test_clusters_large_duplicate_group_without_generating_all_pairs(
    spark, empty, third_term
):
    def make_table(name, *columns):
        df = (
            spark.range(100_000).selectExpr("id AS report_id").selectExpr("*", *columns)
        )
        return Tables(spark, empty.folder)[name].unionByName(
            df, allowMissingColumns=True
        )

    receive_date_expr = "date_from_unix_date(int(report_id % 4 * 7)) AS receive_date"
    tables = Tables(
        spark,
        reports=make_table(
            "reports",
            "string(report_id) AS safety_report_id",
            "'US' AS reporter_country",
            receive_date_expr,
        ),
        patients=make_table(
            "patients", "report_id AS patient_id", "'male' AS sex", "40 AS age_years"
        ),
        drugs=make_table("drugs", "'velorine' AS generic_name", "'1' AS drug_role"),
        reactions=make_table(
            "reactions",
            f"explode(array('Rash', 'Fever', {third_term})) AS reaction_term",
        ),
    )
    clusters_df = duplicates.duplicate_case_clusters(spark, tables)
    counts_df = clusters_df.groupBy("cluster_id", "cluster_size", "is_master").count()
    assert collect_sorted_tuples(counts_df) == [
        ("0", 100_000, False, 99_999),
        ("0", 100_000, True, 1),
    ]


def test_connecting_pairs_preserve_connected_components(spark, monkeypatch):
    monkeypatch.setattr(overlap, "FAMILY_SETS", 2)
    rng = random.Random(4)
    samples = {
        (
            rng.randrange(2),
            rng.choice([0, 7, 15]),
            *sorted(rng.sample(range(24), rng.randint(1, 5))),
        )
        for _ in range(600)
    }
    rows = [
        (set_id, block, day, items)
        for set_id, (block, day, *items) in enumerate(sorted(samples))
    ]
    expected = [
        (a, b)
        for (a, block_a, day_a, x), (b, block_b, day_b, y) in combinations(rows, 2)
        if block_a == block_b
        and abs(day_a - day_b) <= 7
        and 2 * len({*x} & {*y}) >= len({*x, *y})
    ]
    sets_df = spark.createDataFrame(
        rows, "set_id long, block int, day int, items array<int>"
    )
    edge_exprs = ("least(set_id_a, set_id_b)", "greatest(set_id_a, set_id_b)")
    assert (
        collect_sorted_tuples(
            overlap.find_overlapping_pairs(sets_df, 7).selectExpr(*edge_exprs)
        )
        == expected
    )
    connecting_pairs = collect_sorted_tuples(
        overlap.find_connecting_pairs(sets_df, 7).selectExpr(*edge_exprs)
    )
    assert set(connecting_pairs) < set(expected)
    assert connected_components(connecting_pairs) == connected_components(expected)


def test_fuzzy_match_finds_all_names_within_two_edits_at_any_length(spark):
    rng = random.Random(2)

    def mutate(name):
        pos = rng.randint(0, len(name))
        return (
            name[:pos]
            + rng.choice(["", "a", "\U0001d49c"])
            + name[pos + rng.randrange(2) :]
        )

    known_names = {
        "".join(rng.choices("ab\U0001d49c", k=length))
        for length in [*range(14), 40, 600]
        for _ in range(6)
    }
    names = {
        mutate(mutate(mutate(name))) for name in sorted(known_names) for _ in range(8)
    }
    names_df = spark.createDataFrame([(name,) for name in names], "name string")
    known_df = spark.createDataFrame([(name,) for name in known_names], "known string")
    expected_df = names_df.join(
        known_df, expr("levenshtein(name, known) <= 2")
    ).selectExpr("*", "levenshtein(name, known)")
    assert collect_sorted_tuples(
        fuzzy_match_names(names_df, known_df)
    ) == collect_sorted_tuples(expected_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, given, capsys):
    plan = get_final_plan(dashboard.quarterly_timeline(spark, given.folder), capsys)
    assert "EqualTo(drug_role,1)" in plan
    assert "ReadSchema: struct<report_id:bigint,receipt_date:date>" in plan
    assert "indication" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, given, capsys):
    assert "row_number(), 12, Partial" in get_final_plan(
        dashboard.top_comedications(spark, given.folder), capsys
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        applicationId="elsewhere", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
