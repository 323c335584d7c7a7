"""Edge-case tests for each rule, using small datasets with hand-calculated results. All reports are synthetic."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from casewatch.plans import (
    comedication,
    dashboard,
    profiles,
    quality,
    reporting,
    signals,
    trends,
    vocabulary,
)
from tests.support.datasets import assert_same_rows, collect_dicts
from tests.support.samples import make_store_rows


def quarter(offset):
    """Return the start date of the quarter at the given offset, where 0 is Q1 2020."""
    return date(2020 + offset // 4, 1 + 3 * (offset % 4), 1)


def reports(count, suspects="", terms="", others="", **fields):
    """Build `count` identical reports, with one letter per suspect drug, reaction term and concomitant drug."""
    drugs = [(name, "1") for name in suspects] + [(name, "2") for name in others]
    return [{"drugs": drugs, "terms": list(terms), **fields}] * count


@pytest.fixture
def check(spark, make_data):
    def assert_job_output(job, records, expected, watchlist=(), **options):
        result_df = job(
            spark,
            make_data(watchlist=list(watchlist), **make_store_rows(records)).folder,
            **options
        )
        assert_same_rows(
            collect_dicts(result_df),
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_job_output


def test_disproportionality_at_case_and_ratio_thresholds_and_with_zero_cell(check):
    records = (
        reports(20, "A", "x")
        + reports(10, "A", "y")
        + reports(10, "B", "x")
        + reports(15, "B", "y")
    )
    records += reports(3, "B", "z") + reports(2, "B", "w")

    def ci_lower_bound(ror, variance):
        return ror * math.exp(-1.96 * math.sqrt(variance))

    expected = [
        ("A", "x", 20, 10, 10, 20, 2.0, 4.0, ci_lower_bound(4, 0.3), 5.4, True),
        (
            "A",
            "y",
            10,
            20,
            15,
            15,
            2 / 3,
            0.5,
            ci_lower_bound(0.5, 17 / 60),
            192 / 175,
            False,
        ),
        ("B", "x", 10, 20, 20, 10, 0.5, 0.25, ci_lower_bound(0.25, 0.3), 5.4, False),
        (
            "B",
            "y",
            15,
            15,
            10,
            20,
            1.5,
            2.0,
            ci_lower_bound(2, 17 / 60),
            192 / 175,
            False,
        ),
        ("B", "z", 3, 27, 0, 30, None, None, None, 80 / 57, False),
    ]
    check(signals.disproportionality_signals, records, expected)


def test_stratified_signals_include_strata_without_drug_reaction_pair(check):
    men = {"patients": [{"sex": "male"}]}
    women = {"patients": [{"sex": "female"}]}
    records = (
        reports(3, "A", "x", **men)
        + reports(1, "A", "y", **men)
        + reports(1, "B", "x", **men)
    )
    records += (
        reports(1, "B", "y", **men)
        + reports(1, "A", "z", **women)
        + reports(1, "C", "x", **women)
    )
    # Crude: 3 * 1 / (2 * 2). Adjusted: (3 * 1 / 6) / (1 * 1 / 6 + 1 * 1 / 2).
    check(signals.stratified_signals, records, [("A", "x", 3, 0.75, 0.75)])
    check(
        signals.stratified_signals,
        records + reports(2, "C", "w", **women),
        [("A", "x", 3, 2.25, 1.2)],
    )


def test_signal_starts_at_ratio_of_two_and_can_become_inactive(check):
    records = reports(2, "A", "x", receipt_date=quarter(0)) + reports(
        1, "A", "x", receipt_date=quarter(2)
    )
    records += reports(1, "B", "x", receipt_date=quarter(0)) + reports(
        1, "B", "y", receipt_date=quarter(1)
    )
    records += reports(1, "C", "x", receipt_date=quarter(3)) + reports(
        1, "A", "x", receipt_date=quarter(5)
    )
    check(
        signals.signal_onset,
        records + reports(9, "A", "x"),
        [("A", "x", quarter(2), 3, 4, False)],
    )


def test_interaction_uses_higher_single_drug_rate_as_baseline(check):
    records = (
        reports(3, "AB", "x")
        + reports(1, "AB", "y")
        + reports(1, "A", "x")
        + reports(3, "A", "y")
    )
    check(
        signals.interaction_signals,
        records,
        [("A", "B", "x", 3, 4, 0.25, 0.0, 3.5 / 1.5)],
    )


def test_relative_risk_with_and_without_comedication(check):
    records = reports(4, "A", others="B", serious=True) + reports(
        1, "A", others="BB", serious=False
    )
    records += reports(1, "A", others="C", serious=True) + reports(
        3, "A", others="C", serious=False
    )
    check(
        comedication.comedication_risk,
        records + reports(2, "A", others="C"),
        [("A", "B", 5, 4, 4, 1, 3.2)],
    )


def test_frequent_regimens_require_minimum_support_of_five_reports(check):
    records = reports(5, "AB", others="C") + reports(4, "AD") + reports(1, "B")
    expected = [
        (["A", "B"], 2, 5, 25 / 27),
        (["A", "C"], 2, 5, 10 / 9),
        (["B", "C"], 2, 5, 5 / 3),
    ]
    check(
        comedication.frequent_regimens,
        records,
        [*expected, (["A", "B", "C"], 3, 5, 50 / 27)],
    )


def test_surge_must_exceed_twice_baseline_including_empty_quarters(check):
    counts = [
        ("A", 0, 8),
        ("A", 4, 5),
        ("B", 3, 10),
        ("B", 4, 5),
        ("C", 9, 5),
        ("D", 9, 4),
    ]
    records = [
        report
        for name, offset, n in counts
        for report in reports(n, name, receipt_date=quarter(offset))
    ]
    check(
        trends.reporting_surges,
        records,
        [("A", quarter(4), 5, 2.0, 2.5), ("C", quarter(9), 5, 0.0, None)],
    )


def test_forecast_includes_empty_quarters_and_is_clamped_at_zero(check):
    counts = [("A", 0, 1), ("A", 2, 5), ("B", 0, 3)]
    records = [
        report
        for name, offset, n in counts
        for report in reports(n, name, receipt_date=quarter(offset))
    ]
    rising_forecast = [
        ("A", quarter(offset), 6, 2.0 * offset) for offset in (3, 4, 5, 6)
    ]
    check(
        trends.forecast_report_volume,
        records,
        rising_forecast + [("B", quarter(offset), 3, 0.0) for offset in (3, 4, 5, 6)],
    )


def test_lag_percentiles_are_not_interpolated(check):
    lags = [-1, 0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 62]
    records = [
        {"receive_date": quarter(0), "receipt_date": quarter(0) + timedelta(lag)}
        for lag in lags
    ]
    check(reporting.followup_lag, records, [(2020, None, 12, 1, 10, 10.0, 4, 8)])


def test_manufacturer_running_totals_carry_forward_through_empty_quarter(check):
    drug = {"generic_name": "A", "manufacturer_name": "Acme", "drug_role": "1"}
    records = [
        {
            "drugs": [drug] * 2,
            "receipt_date": quarter(offset),
            "serious": offset == 3 or None,
        }
        for offset in (3, 5, 5)
    ]
    expected = [
        (quarter(3), 1, 1, 1, 1),
        (quarter(4), 0, 0, 1, 1),
        (quarter(5), 2, 0, 3, 1),
    ]
    check(
        reporting.manufacturer_quarterly,
        records,
        [("Acme", "A", *row) for row in expected],
    )


def test_heatmap_breaks_tie_for_tenth_term_lexicographically(check):
    records = reports(3, terms="abcdefghi") + reports(1, "AA", "akkjj")
    check(dashboard.reaction_heatmap, records, [("A", "a", 2), ("A", "j", 4)])


def test_drug_series_supports_drug_not_on_watchlist(check):
    records = reports(
        1,
        "AA",
        "yx",
        "C",
        receipt_date=quarter(5),
        serious=True,
        patients=[{"sex": "unknown"}],
    )
    records += reports(
        1, "A", "y", "CCB", receipt_date=quarter(0), patients=[{}]
    ) + reports(1, "B", "z", "A")
    series = [
        ("reactions", ["y", "x"], [3, 2]),
        ("comeds", ["C", "B"], [2, 1]),
        ("timeline", ["2020-01-01", "2021-04-01"], [1, 2]),
        ("sex", ["unknown", "unknown"], [1, 2]),
    ]
    check(
        profiles.drug_series,
        records,
        [("a", *row, 3, 1, 0, 33.3) for row in series],
        [(0, "b", None)],
        slug="a",
    )


def test_recent_reports_skips_newer_reports_without_drug_reaction_pair(check):
    records = [
        {"receipt_date": quarter(0), "drugs": [("a", "1", "VELOR")], "terms": ["rash"]}
    ]
    records += [{"receipt_date": quarter(1) + timedelta(day)} for day in range(40)]
    check(
        dashboard.recent_reports,
        records,
        [(1, "Velor", "Rash", "2020-01-01", False, False, None)],
        limit=1,
    )


def test_plausibility_bounds_are_inclusive(check):
    measurements = [
        ("120", "400"),
        ("120.1", "0.2"),
        ("2", "36"),
        ("2", "36.01"),
        ("30", "0.19"),
    ]
    records = [
        {"patients": [{"age_years": Decimal(age), "weight_kg": Decimal(weight)}]}
        for age, weight in measurements
    ]
    records += [{"serious": True}, {"serious_other": True}, {"outcome": "2020"}]
    records += [{"serious": True, "serious_death": True}]
    findings = {
        "r2": "age_out_of_range",
        "r4": "too_heavy_for_a_child",
        "r5": "weight_out_of_range",
        "r6": "serious_without_a_reason",
        "r7": "reason_but_not_serious",
        "r8": "death_date_but_no_death",
    }
    check(
        quality.implausible_reports,
        records,
        [(*finding, None, None) for finding in findings.items()],
    )


def test_watchlist_distinguishes_substring_from_whole_word_matches(check):
    records = reports(1, ["velor xr", "velor xr", "norvelorine"]) + reports(
        1, ["velor xr", "other"]
    )
    expected = [("Velor", "velor xr", 3, 2, 0), ("Velor", "norvelorine", 1, 1, 1)]
    check(vocabulary.watchlist_name_matches, records, expected, [(0, "Velor", None)])


def test_variants_map_to_most_frequent_spelling_with_lexicographic_tiebreak(check):
    records = reports(
        1, terms=["Rash", "Rash", "RASH ", "dry  eye", "Dry eye", "Cough", " ", ""]
    )
    check(
        vocabulary.reaction_term_variants,
        records,
        [("RASH ", 1, "Rash", 2), ("dry  eye", 1, "Dry eye", 1)],
    )
