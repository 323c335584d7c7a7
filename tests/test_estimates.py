"""Tests that sketches, samples and approximate searches stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from casewatch.plans import duplicates, reporting, sketches
from casewatch.sources.tables import Tables
from tests.support.datasets import (
    assert_same_rows,
    only,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.feed_model import group_by
from tests.support.samples import make_store_rows

JOBS = [
    sketches.approx_report_counts,
    sketches.approx_patient_quantiles,
    sketches.approx_frequent_pairs,
    duplicates.similar_reports,
    reporting.review_sample,
]


@pytest.fixture(scope="module")
def results(spark, data):
    return data.run(spark, JOBS)


def test_approx_report_counts_are_within_tolerance(results, data):
    exact_counts = data.sql("""
        SELECT ['both', 'manufacturer', 'generic', 'total'][1 + grouping(manufacturer_name, generic_name)] AS grain,
               manufacturer_name, generic_name, count(*) AS drug_rows, count(DISTINCT report_id) AS reports
        FROM drugs WHERE manufacturer_name IS NOT NULL AND generic_name IS NOT NULL
        GROUP BY CUBE (manufacturer_name, generic_name) HAVING drug_rows > 0""")
    rows = results[sketches.approx_report_counts]
    columns = ("grain", "manufacturer_name", "generic_name", "drug_rows")
    assert_same_rows(only(rows, *columns), only(exact_counts, *columns))
    estimates = {
        (row["manufacturer_name"], row["generic_name"]): row["approx_reports"]
        for row in rows
    }
    for row in exact_counts:
        estimate = estimates[row["manufacturer_name"], row["generic_name"]]
        assert estimate == pytest.approx(row["reports"], rel=0.05, abs=2)


def test_merged_sketches_do_not_double_count_overlapping_loads(
    spark, make_data, tmp_path
):
    data = make_data(
        **make_store_rows(
            [{"drugs": [{"generic_name": "a", "manufacturer_name": "m"}]}] * 30
        )
    )
    for load_name in ("first", "second"):
        sketches.approx_report_counts(spark, data.folder, out=str(tmp_path / load_name))
    merged_df = sketches.roll_up_sketches(
        spark.read.parquet(str(tmp_path / "first"), str(tmp_path / "second"))
    )
    assert collect_sorted_tuples(merged_df.where("grain = 'total'")) == [
        ("total", None, None, 60, 30)
    ]


def test_approx_quantiles_are_within_rank_error(results, data):
    exact_groups = data.sql("""
        SELECT generic_name, measure, list(value ORDER BY value) AS ordered
        FROM (UNPIVOT (
            SELECT generic_name, age_years::DOUBLE AS age_years, weight_kg::DOUBLE AS weight_kg
            FROM drugs JOIN reports USING (report_id) JOIN patients USING (report_id)
            WHERE drug_role = '1' AND generic_name IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY generic_name, report_id ORDER BY patient_id) = 1
        ) ON age_years, weight_kg INTO NAME measure VALUE value)
        GROUP BY ALL""")
    estimates = {
        (row["generic_name"], row["measure"]): row
        for row in results[sketches.approx_patient_quantiles]
    }
    assert len(estimates) == len(exact_groups)
    for group in exact_groups:
        row, values = (
            estimates[group["generic_name"], group["measure"]],
            group["ordered"],
        )
        assert row["n"] == len(values)
        for column, probability in sketches.QUANTILES.items():
            assert row[column] in values
            assert (
                bisect_left(values, row[column])
                <= (probability + 0.002) * len(values) + 1
            )
            assert (
                bisect_right(values, row[column])
                >= (probability - 0.002) * len(values) - 1
            )


def test_frequent_pairs_are_exact(results, data):
    expected = data.sql("""
        SELECT generic_name, reaction_term, count(*) AS approx_n, (sum(count(*)) OVER ())::BIGINT AS total_pairs
        FROM drugs JOIN reports USING (report_id) JOIN reactions USING (report_id)
        WHERE drug_role = '1' AND generic_name IS NOT NULL AND reaction_term IS NOT NULL
        GROUP BY 1, 2 QUALIFY approx_n > total_pairs / 1000""")
    assert_same_rows(results[sketches.approx_frequent_pairs], expected)


def test_similar_reports_precision_and_recall(results, data):
    eligible_reports = data.sql("""
        SELECT safety_report_id, list(DISTINCT feature) AS features
        FROM (SELECT report_id, 'd' || generic_name AS feature FROM drugs
              UNION SELECT report_id, 'r' || reaction_term FROM reactions) JOIN reports USING (report_id)
        WHERE feature IS NOT NULL GROUP BY ALL HAVING len(features) >= 8 ORDER BY 1""")
    feature_sets = [
        (row["safety_report_id"], set(row["features"])) for row in eligible_reports
    ]
    exact_pairs = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(feature_sets, 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    }
    rows = results[duplicates.similar_reports]
    actual_pairs = {(row["id_a"], row["id_b"]): row["jaccard"] for row in rows}
    assert len(actual_pairs) == len(rows)
    assert actual_pairs.items() <= exact_pairs.items()
    missed_scores = [
        exact_pairs[pair] for pair in exact_pairs.keys() - actual_pairs.keys()
    ]
    assert len(missed_scores) <= math.ceil(len(exact_pairs) / 100)
    assert 1.0 not in missed_scores


def test_sample_sizes_and_weights(results, data):
    strata = data.sql("""
        SELECT slug, serious IS TRUE AS is_serious, list(DISTINCT safety_report_id) AS members
        FROM drugs JOIN reports USING (report_id)
        JOIN watchlist ON contains(lower(generic_name), lower(slug)) OR contains(lower(medicinal_product), lower(slug))
        WHERE drug_role = '1' GROUP BY ALL""")
    samples = group_by(
        results[reporting.review_sample], lambda row: (row["slug"], row["is_serious"])
    )
    assert len(samples) == len(strata)
    for stratum in strata:
        sample, members = samples[stratum["slug"], stratum["is_serious"]], set(
            stratum["members"]
        )
        assert (
            len({row["safety_report_id"] for row in sample} & members)
            == len(sample)
            == min(25, len(members))
        )
        assert {(row["stratum_size"], row["weight"]) for row in sample} == {
            (len(members), len(members) / len(sample))
        }


def test_sample_is_deterministic_and_uniform(spark, make_data):
    generic_name = "".join(f"<{i}>" for i in range(200))
    watchlist = [(i, f"<{i}>", None) for i in range(200)]
    data = make_data(
        watchlist=watchlist, **make_store_rows([{"drugs": [(generic_name, "1")]}] * 100)
    )
    sample = collect_dicts(reporting.review_sample(spark, data.folder))
    repartitioned_tables = Tables(
        spark, data.folder, drugs=Tables(spark, data.folder).drugs.repartition(5)
    )
    assert_same_rows(
        collect_dicts(reporting.review_sample(spark, repartitioned_tables)), sample
    )
    assert collect_sorted_tuples(
        reporting.review_sample(spark, data.folder, seed=2)
    ) != collect_sorted_tuples(reporting.review_sample(spark, repartitioned_tables))
    # Across 200 samples of 25%, each report is expected 50 times, with a standard deviation of about 6.
    selection_counts = Counter(row["safety_report_id"] for row in sample)
    assert len(selection_counts) == 100
    assert 25 < min(selection_counts.values()) <= max(selection_counts.values()) < 75
