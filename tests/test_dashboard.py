"""Tests for dashboard metrics (hand-computed from six reports), JSON exports and the CLI."""

import json
from datetime import date
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from casewatch import cli
from casewatch.codes import DEFAULT_LISTS
from casewatch.operators.cohorts import KPI_COLUMNS
from casewatch.plans import dashboard, profiles
from tests.support.datasets import Dataset, collect_dicts, collect_sorted_tuples
from tests.support.samples import make_store_rows

INJURY = "DRUG-INDUCED LIVER INJURY"
XANAX = ("alprazolam", "1", "XANAX")
CO_XANAX = ("alprazolam", "2", "XANAX")
ASPIRIN = ("aspirin", "2", "ASPIRIN")

# Synthetic reports: (receipt date, serious, fatal, sex, drugs, reaction terms).
REPORTS = [
    (
        date(2023, 1, 15),
        True,
        True,
        "female",
        [XANAX, XANAX, ASPIRIN, ASPIRIN],
        ["Nausea", INJURY],
    ),
    (date(2023, 3, 31), False, None, None, [XANAX, CO_XANAX, ASPIRIN], ["Nausea"]),
    (date(2023, 4, 1), True, None, "unknown", [XANAX], ["Headache", None]),
    (None, None, None, "male", [CO_XANAX, ("quetiapine", "1", "SEROQUEL")], ["Nausea"]),
    (
        date(2023, 7, 4),
        True,
        None,
        "male",
        [("alprazolam", "1", "ALPRAZOLAM"), (None, "1")],
        ["Headache"],
    ),
    (date(2023, 8, 1), False, None, "female", [], ["Rash"]),
]


@pytest.fixture(scope="module")
def six(tmp_path_factory):
    reports = [
        {
            "receipt_date": receipt_date,
            "serious": serious,
            "serious_death": fatal,
            "patients": [{"sex": sex}],
            "drugs": drugs,
            "terms": terms,
        }
        for receipt_date, serious, fatal, sex, drugs, terms in REPORTS
    ]
    return Dataset.write(
        tmp_path_factory.mktemp("six"),
        watchlist=DEFAULT_LISTS["watchlist"],
        **make_store_rows(reports),
    ).folder


@pytest.mark.parametrize(
    ("job", "slug", "expected"),
    [
        (dashboard.kpis_by_drug, "xanax", [(4, 2, 1, 50.0)]),
        (dashboard.kpis_by_drug, "ritalin", [(0, 0, 0, None)]),
        (
            dashboard.quarterly_timeline,
            "xanax",
            [(date(2023, 1, 1), 3), (date(2023, 4, 1), 1)],
        ),
        (
            dashboard.sex_distribution,
            "xanax",
            [("female", 2), ("unknown", 1), ("unknown", 1)],
        ),
        (
            dashboard.drug_summary,
            "xanax",
            [("Xanax", "alprazolam", 4, 50.0, 1, "Nausea")],
        ),
        (dashboard.drug_summary, "olanzapine", [("Olanzapine", "", 0, 0.0, 0, "—")]),
        (
            dashboard.top_reactions_by_drug,
            "xanax",
            [(1, "Nausea", 3), (2, INJURY, 2), (3, "Headache", 1)],
        ),
        (
            dashboard.top_comedications,
            "xanax",
            [(1, "aspirin", 2), (2, "alprazolam", 1)],
        ),
    ],
)
def test_per_drug_metrics(spark, six, job, slug, expected):
    assert (
        collect_sorted_tuples(job(spark, six).where(f"slug = '{slug}'").drop("slug"))
        == expected
    )


def test_overall_metrics(spark, six):
    assert collect_sorted_tuples(dashboard.kpis_overall(spark, six)) == [
        (5, 3, 1, 60.0, 6)
    ]
    assert collect_sorted_tuples(dashboard.top_reactions_overall(spark, six)) == [
        (1, "Nausea", 4, 66.67),
        (2, "Headache", 3, 50.0),
        (3, "Drug-Induced Liver Injury", 2, 33.33),
    ]
    assert collect_sorted_tuples(dashboard.top_drugs(spark, six, limit=3)) == [
        (1, "Xanax", 4, 100.0),
        (2, "Seroquel", 1, 25.0),
        (3, "Adderall", 0, 0.0),
    ]
    assert (
        collect_dicts(dashboard.report_counts_by_generic(spark, six))[0]["generic_name"]
        == "alprazolam"
    )
    recent_rows = collect_sorted_tuples(dashboard.recent_reports(spark, six))
    assert (len(recent_rows), recent_rows[0]) == (
        7,
        (1, "Alprazolam", "Headache", "2023-07-04", True, False, None),
    )


def as_document(row):
    json_row = json.loads(json.dumps(row, default=str))
    return {"kpis": {column: json_row.pop(column) for column in KPI_COLUMNS}} | json_row


def test_overview_json_matches_returned_row(spark, odd, tmp_path):
    (row,) = collect_dicts(
        profiles.overview_json(spark, odd.folder, out=str(tmp_path / "overview"))
    )
    (file,) = tmp_path.rglob("part-*.json")
    assert json.loads(file.read_bytes()) == as_document(row)


def test_drug_profile_json_writes_one_matching_document_per_slug(spark, odd, tmp_path):
    rows = collect_dicts(
        profiles.drug_profile_json(spark, odd.folder, out=str(tmp_path / "profiles"))
    )
    files = list(tmp_path.rglob("part-*.json"))
    assert len(files) == len(odd["watchlist"])
    documents = {
        unquote(file.parent.name): json.loads(file.read_bytes()) for file in files
    }
    assert documents == {f"slug={row.pop('slug')}": as_document(row) for row in rows}


def test_command_line(spark, six, tmp_path, capsys):
    cli.main(
        ["top_drugs", "--source", six, "--limit", "1", "--save", str(tmp_path / "top")]
    )
    assert pq.read_table(tmp_path / "top").to_pylist() == [
        {"rank": 1, "drug": "Xanax", "count": 4, "pct": 100.0}
    ]

    cli.main(
        [
            "sql",
            "SELECT max(generic_name) FROM drugs WHERE drug_role = :role",
            "--bind",
            "role",
            "2",
            "--source",
            six,
        ]
    )
    assert "aspirin" in capsys.readouterr().out

    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "stream_fatal_alerts" in capsys.readouterr().out
