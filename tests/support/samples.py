"""Edge-case test data. All names, reports and corrupted strings in this module are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from casewatch.codes import REACTION_OUTCOMES, REPORTER_TYPES
from casewatch.operators.records import FLAG_KEYS
from casewatch.schemas import SERIOUSNESS_FLAGS
from tests.support.feed_model import JsonNumber, serialize_json

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
ABSENT = object()

WATCHLIST = [
    (3, "velor", "Velor (velorine)"),
    (1, "TAMIX", " Tamix ( tamixol acid ) (oral)"),
    (2, "5%_", None),
    (0, "d'or\\${x}", "D'or) (a) b"),
    (7, "éko/ν", "Éko ()"),
    (9, "nowhere", "Nowhere (quillan"),
]
TARGETS = [
    (1, "main", "velor", "velorine"),
    (2, "main", "éko/ν = 5%", "tamixol acid"),
    (3, "main", "", "--"),
    (4, "main", "velor", "ine"),
    (9, "topup", "Velor-XR", "quillan"),
    (7, "topup", "007", "TAMIXOL"),
    (8, "topup", "nowhere", "acid tamixol"),
]

GENERIC_NAMES = ["velorine"] * 6 + ["tamixol acid", "tamixol", "quillan", "brenzol"] * 2
GENERIC_NAMES += [
    None,
    "",
    "Velorine",
    "saline 5%_",
    "saline 5mg",
    "d'or\\${x}",
    "éko/ν",
    "ゾルネ",
    "\U0001d49cxol",
    "ｚol",
    "zol ",
]
MISSPELLED_NAMES = [
    "velorin",
    "vleorine",
    "tamixal acd",
    "quillanss",
    "brenzöl",
    "xxbrenzol",
    "brnzl",
    "tamixolacid ",
    "q" * 300,
]
PRODUCTS = [
    None,
    "",
    "VELOR",
    "Velor XR",
    " TAMIX\t",
    "ÉKO/Ν",
    "brenzol-2x",
    " ",
    "o'neil ゾルネab",
]
TERMS = ["Nausea"] * 5 + ["Rash", "Headache", "drug-induced ITCH"] * 2
TERMS += [
    None,
    "",
    "NAUSEA",
    "Nausea ",
    "Crohn's",
    "Ödem 2b",
    "\U0001d49c",
    "ｚ",
    "Cough",
    "Fever",
]
ROLES = ["1"] * 6 + ["2"] * 5 + ["3", "3", "", "1 ", None]

CODES = [
    ABSENT,
    None,
    "",
    "1",
    "1",
    "1",
    "2",
    "2",
    "3",
    "4",
    "5",
    "6",
    "0",
    "01",
    "1 ",
    True,
    False,
]
CODES += [JsonNumber(code) for code in ("1", "2", "1.0", "1.50", "1e0", "2E+1")]
DATES = [
    ABSENT,
    None,
    "",
    "20230115",
    "20240630",
    "20191231",
    "2021-07-04",
    " 2023-1-5\n",
    "2023111",
    "2023110",
]
DATES += [
    "202311",
    "202301",
    "20230230",
    "00000101",
    "0001-01-01",
    "15821010",
    "2023-0115",
    "٢٠٢٣٠١١٥",
]
DATES += [JsonNumber("20220203"), JsonNumber("20220203.0")]
MEASURES = [
    ABSENT,
    None,
    "",
    "45",
    "45.25",
    " 70.125 ",
    "+7",
    ".5",
    "5.",
    "1e2",
    "0",
    "-0",
    "-1",
    "-0.01",
    "nan",
]
MEASURES += [
    "5d",
    "7,5",
    "0x1p3",
    "1_0",
    "-inf",
    "9999.94",
    "1e-400",
    True,
    JsonNumber("1.005"),
    JsonNumber("2.5E1"),
]
OVERFLOW_VALUES = [
    "9999.95",
    "9999.995",
    "inf",
    "+Infinity",
    "1e400",
    JsonNumber("12345"),
    JsonNumber("1e999"),
]
WRONG_TYPE_VALUES = [
    None,
    "text",
    JsonNumber("3"),
    JsonNumber("0.5"),
    True,
    [],
    [None],
    [[]],
    {},
]
NON_OBJECT_VALUES = [
    None,
    JsonNumber("7"),
    JsonNumber("7.10"),
    "text",
    '{"safetyreportid":"x"}',
    [{"safetyreportid": "x"}],
    True,
    [],
]
INVALID_JSON_PAYLOADS = [
    None,
    "",
    " ",
    '{"safetyreportid":"a"',
    '{"safetyreportid":"a"} x',
    "{'safetyreportid':'a'}",
    "1,2",
    "{}{}",
]
INVALID_JSON_PAYLOADS += [
    '{"safetyreportid":NaN}',
    '{"safetyreportid":01.5}',
    '{1.5:"a"}',
    "1]",
]


def make_store_rows(reports: list[dict]) -> dict[str, list[dict]]:
    """Build store tables from reports with nested `patients` (dicts), `drugs` and `terms`.

    A drug is a dict, or a tuple of generic name, role and optionally the product. A term is a string or a dict.
    """
    tables = {"reports": [], "patients": [], "drugs": [], "reactions": []}
    for report_id, report in enumerate(reports, 1):
        common = {
            "report_id": report_id,
            "created_at": NOON + timedelta(minutes=20 * report_id),
        }
        tables["reports"].append(
            {"safety_report_id": f"r{report_id}", **common, **report}
        )
        columns = ("generic_name", "drug_role", "medicinal_product")
        children = {
            "patients": report.get("patients", []),
            "drugs": [
                drug if isinstance(drug, dict) else dict(zip(columns, drug))
                for drug in report.get("drugs", [])
            ],
            "reactions": [
                term if isinstance(term, dict) else {"reaction_term": term}
                for term in report.get("terms", [])
            ],
        }
        for table, rows in children.items():
            for row in rows:
                tables[table].append(
                    {f"{table[:-1]}_id": len(tables[table]) + 1, **common, **row}
                )
    return tables


def make_raw_rows(*batches: list) -> list[tuple]:
    """Build `raw_reports` rows from batches of JSON values."""
    records = [
        (batch_id, value) for batch_id, batch in enumerate(batches) for value in batch
    ]
    return [
        (record_id, batch_id, NOON, serialize_json(value))
        for record_id, (batch_id, value) in enumerate(records)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    tables = (
        _generate_edge_case_store(rng)
        | _generate_edge_case_feeds(rng)
        | {"watchlist": list(WATCHLIST), "search_targets": list(TARGETS)}
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_edge_case_store(rng: random.Random) -> dict[str, list]:
    pick = rng.choice

    def make_date():
        return pick(
            [None]
            + [date(2019, 1, 1) + timedelta(rng.randrange(1800))] * 7
            + [date(2023, 12, 31)] * 2
        )

    def make_drug():
        is_misspelled = rng.random() < 0.05
        return {
            "generic_name": pick(MISSPELLED_NAMES if is_misspelled else GENERIC_NAMES),
            "manufacturer_name": (
                None
                if is_misspelled
                else pick([None, "", "Acme & Søn", "Acme & Søn", "Bolt "])
            ),
            "drug_role": pick(ROLES),
            "medicinal_product": pick(PRODUCTS),
            "indication": pick([None, "", "PAIN"]),
        }

    def make_reaction():
        return {
            "reaction_term": pick(TERMS),
            "outcome": pick([None, "Fatal", *REACTION_OUTCOMES.values()]),
        }

    def make_patient():
        age = pick(
            [None, "-1", "0", "17.9", "18", "40", "40", "64.9", "65", "120", "120.1"]
        )
        weight = pick([None, Decimal(0), Decimal(rng.randrange(999999)) / 100])
        return {
            "age_years": age and Decimal(age),
            "sex": pick([None, "unknown", "Male", "male", "female", "female"]),
            "weight_kg": weight,
        }

    reports = [
        {
            "receipt_date": make_date(),
            "receive_date": make_date(),
            "etl_run_id": pick([None, 1, 2, 3, 99]),
            **{flag: pick([None, True, False]) for flag in SERIOUSNESS_FLAGS},
            "reporter_country": pick([None, "", "US", "US", "us"]),
            "reporter_qualification": pick([None, *REPORTER_TYPES.values()]),
            "patients": [make_patient() for _ in range(pick([0, 1, 1, 1, 1, 1, 1, 2]))],
            "drugs": [make_drug() for _ in range(pick([0, 1, 2, 3, 4, 8]))],
            "terms": [make_reaction() for _ in range(pick([0, 1, 2, 3, 4, 8]))],
        }
        for _ in range(300)
    ]
    reports[0] |= {
        "drugs": [make_drug() for _ in range(150)],
        "terms": [make_reaction() for _ in range(40)],
    }
    # Add chains of near-duplicates, each within a few days of the previous one and often with a term added or removed.
    for report in reports[:40]:
        for _ in range(pick([1, 2, 6])):
            next_date = report["receive_date"] and report["receive_date"] + timedelta(
                pick([0, 0, 3, 7, 8])
            )
            terms = pick(
                [
                    report["terms"],
                    report["terms"][1:],
                    [*report["terms"], make_reaction()],
                ]
            )
            report = report | {
                "receive_date": next_date,
                "receipt_date": pick([make_date(), report["receipt_date"]]),
                "terms": terms,
            }
            reports.append(report)

    tables = make_store_rows(reports)
    tables["reports"] = [
        report for report in tables["reports"][:-3] if report["report_id"] % 29
    ]
    for row in tables["drugs"]:
        row["created_at"] += pick([0, 0, 0, 1, -1]) * timedelta(
            hours=1, microseconds=pick([0, 1])
        )
    loaded_count = sum(report["etl_run_id"] == 1 for report in tables["reports"])
    tables["etl_runs"] = [
        (
            1,
            "velor",
            "/drug/event",
            loaded_count + 5,
            loaded_count,
            2,
            "complete",
            None,
            NOON,
            NOON + timedelta(microseconds=1),
        ),
        (2, "", "/drug/event", 9, 9, 0, "complete", "", NOON, NOON),
        (3, "éko ", "/drug/event", 9, 0, 0, "error", "trace\n" * 9000, NOON, None),
        (4, "velor", "/drug/event", 0, 0, 0, "Complete", None, NOON, None),
    ]
    tables["withdrawals"] = [
        (
            pick(
                [None, "r1 ", "gone", f"r{rng.randrange(60)}", f"r{rng.randrange(60)}"]
            ),
            NOON,
            None,
        )
        for _ in range(90)
    ]
    return tables


def _generate_edge_case_record(rng: random.Random):
    pick = rng.choice

    def make_object(**fields):
        return {
            key: value
            for key, value in rng.sample(list(fields.items()), len(fields))
            if value is not ABSENT
        }

    def maybe_corrupt(value):
        return rng.choices([value, ABSENT, pick(WRONG_TYPE_VALUES)], [90, 8, 2])[0]

    def make_entries(factory):
        entries = [
            pick(WRONG_TYPE_VALUES) if rng.random() < 0.01 else factory()
            for _ in range(rng.randrange(5))
        ]
        return maybe_corrupt(factory() if rng.random() < 0.15 else entries)

    def make_names(pool):
        names = [
            pick([*pool, JsonNumber("1.50"), JsonNumber("7"), "007", " Tamixol  ACID "])
            for _ in range(rng.randint(1, 2))
        ]
        return rng.choices(
            [names, ABSENT, pick([None, [], "velorine", JsonNumber("1.5"), {}])],
            [85, 13, 2],
        )[0]

    def make_drug():
        link_index = rng.randrange(60)
        brands = pick(
            [
                make_names(PRODUCTS),
                make_names(PRODUCTS),
                [f"Link {link_index}", f"LINK  {link_index + 1}"],
            ]
        )
        generics = ABSENT if "Link" in str(brands) else make_names(GENERIC_NAMES)
        openfda = make_object(
            brand_name=brands,
            generic_name=generics,
            manufacturer_name=make_names(['Acme "1.5]" \\', None]),
        )
        role = pick([*CODES, *"1" * 12])
        return make_object(
            medicinalproduct=pick([ABSENT, *PRODUCTS]),
            drugcharacterization=role,
            drugindication=pick(CODES),
            openfda=maybe_corrupt(openfda),
        )

    def make_measure():
        return pick(OVERFLOW_VALUES if rng.random() < 0.08 else MEASURES)

    if rng.random() < 0.05:
        return pick(NON_OBJECT_VALUES)
    edge_case_id = pick(
        [
            ABSENT,
            None,
            "",
            False,
            True,
            "false",
            "0",
            "0.0",
            "n1 ",
            *map(JsonNumber, ("0", "0.0", "-0e3", "12", "1.50")),
        ]
    )
    patient = make_object(
        patientonsetage=make_measure(),
        patientweight=make_measure(),
        patientsex=pick(CODES),
        patientdeath=maybe_corrupt(make_object(patientdeathdate=pick(DATES))),
        drug=make_entries(make_drug),
        reaction=make_entries(
            lambda: make_object(
                reactionmeddrapt=pick([ABSENT, *TERMS]), reactionoutcome=pick(CODES)
            )
        ),
    )
    return make_object(
        safetyreportid=pick(
            [
                edge_case_id,
                "hot",
                f"r{rng.randrange(80)}",
                *[f"n{rng.randrange(120)}"] * 3,
            ]
        ),
        **{
            "receiptdate": pick(DATES),
            "receivedate": pick(DATES),
            "occurcountry": pick([ABSENT, None, "", "US"]),
        },
        **{key: pick(CODES) for key in FLAG_KEYS.values()},
        **{
            "primarysource": maybe_corrupt(make_object(qualification=pick(CODES))),
            "patient": maybe_corrupt(patient),
        },
        narrative=pick(
            [ABSENT] * 30
            + [{"patient": None, "SERIOUS": "1"}, 'he said "2.5," \\ \n' * 3000]
        ),
    )


def _generate_edge_case_feeds(rng: random.Random) -> dict[str, list]:
    pick = rng.choice

    def make_timestamp():
        return NOON + timedelta(
            minutes=30 * rng.randrange(40), microseconds=pick([0, -1])
        )

    def make_payload():
        return (
            pick(INVALID_JSON_PAYLOADS)
            if rng.random() < 0.06
            else serialize_json(
                _generate_edge_case_record(rng), pick(["", "", " ", "\n"])
            )
        )

    def make_response(force_success: bool):
        body = serialize_json(
            {
                "meta": {"results": {}},
                "results": [
                    _generate_edge_case_record(rng) for _ in range(rng.randint(1, 4))
                ],
            }
        )
        no_results_body = pick(
            [
                '{"results":[]}',
                '{"meta":{"results":[1]}}',
                '{"results":{}}',
                '[{"results":[1]}]',
                "null",
            ]
        )
        edge_case_responses = [
            (429, body),
            (None, None),
            (200, body[:-2]),
            (200, body + "x"),
            (200, None),
            (404, body),
            (500, ""),
            (200, no_results_body),
        ]
        return (
            (200, body)
            if force_success or rng.random() < 0.65
            else pick(edge_case_responses)
        )

    record_ids = {*range(300), *(rng.randrange(-(2**62), 2**62) for _ in range(300))}
    pages = [
        (batch_id, page_no, attempt, status, make_timestamp(), body)
        for batch_id in range(20, 55)
        for page_no in range(-1, 12 if batch_id < 23 else rng.randrange(6))
        for attempt in pick(
            [[1], [1, 2], [2, 3]]
            + ([[], [0, 1], [4], [1, 2, 3, 4]] if batch_id >= 23 else [])
            + [[1]] * 4
        )
        for status, body in [make_response(force_success=batch_id < 23)]
    ]
    format_by_batch = {
        batch_id: "records" if batch_id < 20 and batch_id != 2 else "pages"
        for batch_id in range(1, 58)
        if batch_id != 30
    }
    return {
        "raw_reports": [
            (
                record_id,
                pick([-5, 1, 1, 1, 2, 3, 8, 2**40]),
                make_timestamp(),
                make_payload(),
            )
            for record_id in sorted(record_ids)
        ],
        "response_pages": pages + rng.sample(pages, 25),
        "extract_batches": [
            (batch_id, pick([1, 2, 3, 4, 7, 9, 55]), landed_as, NOON)
            for batch_id, landed_as in format_by_batch.items()
        ],
    }
