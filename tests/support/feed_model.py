"""Brute-force Python reference model of the raw record and pagination rules, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property

from casewatch import codes
from casewatch.operators.records import FLAG_KEYS

NOT_JSON = object()


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its original literal text."""

    spelling: str


def parse_json(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            payload,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return NOT_JSON


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def connected_components(linked_sets):
    component_by_member = {}
    for members in linked_sets:
        merged = frozenset(members).union(
            *(component_by_member.get(member, ()) for member in members)
        )
        component_by_member |= dict.fromkeys(merged, merged)
    return set(component_by_member.values())


def get_nested(value, *path):
    for key in path:
        exists = (
            isinstance(value, list) and value
            if key == 0
            else isinstance(value, dict) and key in value
        )
        value = value[key] if exists else None
    return value


def text(value, *path) -> str | None:
    match get_nested(value, *path):
        case JsonNumber(literal):
            return literal
        case bool(flag):
            return json.dumps(flag)
        case other:
            return other


def entries(document, key: str) -> list:
    match get_nested(document, "patient", key):
        case list(items):
            return items
        case dict(item):
            return [item]
    return []


def get_string_list(entry, key: str) -> list[str]:
    values = get_nested(entry, "openfda", key)
    return (
        [name for name in values if isinstance(name, str)]
        if isinstance(values, list)
        else []
    )


def tidy(name: str) -> str:
    return " ".join(name.lower().split())


def parse_date(raw_value: str | None) -> date | None:
    """Parse a date, trying a two-digit month before a one-digit month."""
    for month_digits in (2, 1):
        match = re.fullmatch(
            rf"([0-9]{{4}})(-?)([0-9]{{{month_digits}}})\2([0-9]{{1,2}})",
            (raw_value or "").strip(),
        )
        if match and 1 <= int(match[3]) <= 12 and 1 <= int(match[4]) <= 31:
            try:
                return date(int(match[1]), int(match[3]), int(match[4]))
            except ValueError:
                return None
    return None


def parse_measure(raw_value: str | None, scale: int) -> Decimal | None:
    """Parse a non-negative measurement to `scale` decimal places, returning Infinity on overflow."""
    raw_value = (raw_value or "").strip().lower()
    is_number = re.fullmatch(
        r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)", raw_value
    )
    if not is_number or float(raw_value) < 0:
        return None
    rounded = min(Decimal(raw_value), Decimal(10_000)).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP
    )
    return abs(rounded) if rounded < 10_000 else Decimal("Infinity")


@dataclass(eq=False)
class Record:
    record_id: int
    batch_id: int
    payload: str | None
    fetched_at: object = None

    @cached_property
    def document(self):
        return parse_json(self.payload)

    @cached_property
    def id(self) -> str | None:
        value = get_nested(self.document, "safetyreportid")
        is_zero = isinstance(value, JsonNumber) and Decimal(value.spelling) == 0
        return None if is_zero or value in (None, "", False) else text(value)

    @cached_property
    def wrong_kinds(self) -> list[str]:
        patient = get_nested(self.document, "patient")
        drugs = entries(self.document, "drug")
        objects = [
            (self.document, "primarysource"),
            (self.document, "patient"),
            (patient, "patientdeath"),
        ]
        checks = [
            (*field, lambda value: isinstance(value, dict))
            for field in objects + [(d, "openfda") for d in drugs]
        ]
        for key in ("drug", "reaction"):
            all_objects = all(
                isinstance(entry, dict) for entry in entries(self.document, key)
            )
            checks.append(
                (
                    patient,
                    key,
                    lambda value, valid=all_objects: isinstance(value, list | dict)
                    and valid,
                )
            )
        for key in ("generic_name", "manufacturer_name"):
            checks += [
                (
                    get_nested(d, "openfda"),
                    key,
                    lambda value: isinstance(value, list) and value,
                )
                for d in drugs
            ]
        return sorted(
            {
                key
                for obj, key, is_valid in checks
                if isinstance(obj, dict) and key in obj and not is_valid(obj[key])
            }
        )

    @cached_property
    def overflowing(self) -> list[str]:
        keys = {"age_years": "patientonsetage", "weight_kg": "patientweight"}
        return [
            key
            for column, key in keys.items()
            if self.patient[column] == Decimal("Infinity")
        ]

    @cached_property
    def status(self) -> str:
        conditions = {
            "not_object": not isinstance(self.document, dict),
            "no_id": self.id is None,
            "malformed": self.wrong_kinds,
            "overflow": self.overflowing,
        }
        return next(
            (status for status, applies in conditions.items() if applies), "usable"
        )

    @property
    def well_formed(self) -> bool:
        return self.status in ("usable", "overflow")

    @cached_property
    def header(self) -> dict:
        return {
            "receipt_date": parse_date(text(self.document, "receiptdate")),
            "receive_date": parse_date(text(self.document, "receivedate")),
            **{
                column: {None: None, "1": True}.get(text(self.document, key), False)
                for column, key in FLAG_KEYS.items()
            },
            "reporter_country": text(self.document, "occurcountry"),
            "reporter_qualification": codes.REPORTER_TYPES.get(
                text(self.document, "primarysource", "qualification")
            ),
            "outcome": text(
                self.document, "patient", "patientdeath", "patientdeathdate"
            ),
        }

    @cached_property
    def patient(self) -> dict:
        return {
            "age_years": parse_measure(
                text(self.document, "patient", "patientonsetage"), 1
            ),
            "sex": codes.SEXES.get(text(self.document, "patient", "patientsex")),
            "weight_kg": parse_measure(
                text(self.document, "patient", "patientweight"), 2
            ),
        }

    @cached_property
    def drugs(self) -> list[dict]:
        return [
            {
                "medicinal_product": (product := text(entry, "medicinalproduct")),
                "generic_name": next(
                    map(
                        tidy,
                        filter(
                            None, [text(entry, "openfda", "generic_name", 0), product]
                        ),
                    ),
                    None,
                ),
                "manufacturer_name": text(entry, "openfda", "manufacturer_name", 0),
                "drug_role": (role := text(entry, "drugcharacterization") or ""),
                "drug_role_label": codes.DRUG_ROLES.get(role, "unknown"),
                "indication": text(entry, "drugindication"),
            }
            for entry in entries(self.document, "drug")
        ]

    @cached_property
    def reactions(self) -> list[dict]:
        return [
            {
                "reaction_term": text(e, "reactionmeddrapt"),
                "outcome": codes.REACTION_OUTCOMES.get(text(e, "reactionoutcome")),
            }
            for e in entries(self.document, "reaction")
        ]

    @property
    def news(self) -> int:
        """The receipt date as an ordinal, with nulls sorting first."""
        return date_ordinal(self.header["receipt_date"])

    def suspect_rows(self, slug: str) -> int:
        name_pairs = [
            (d["generic_name"], d["medicinal_product"])
            for d in self.drugs
            if d["drug_role"] == "1"
        ]
        return sum(
            any(name is not None and slug.lower() in name.lower() for name in pair)
            for pair in name_pairs
        )

    def is_found(self, key: str, term: str) -> bool:
        def tokenize(name):
            return [word.lower() for word in re.findall(r"[^\W_]+", name)]

        phrase = tokenize(term)
        names = [
            tokenize(name)
            for entry in entries(self.document, "drug")
            for name in get_string_list(entry, key)
        ]
        return bool(phrase) and any(
            name[i : i + len(phrase)] == phrase
            for name in names
            for i in range(len(name))
        )


def date_ordinal(day: date | None) -> int:
    return day.toordinal() if day else 0


def raw_records(data) -> list[Record]:
    return sorted(
        (Record(**row) for row in data["raw_reports"]),
        key=lambda record: record.record_id,
    )


def stored_ids(data) -> set[str]:
    return {report["safety_report_id"] for report in data["reports"]}


def classify_records(
    records: list[Record], existing_ids=frozenset()
) -> dict[Record, str]:
    """Map each record to the reason it is loaded or rejected, comparing it with all records that share its id."""
    records_by_id = group_by(
        (record for record in records if record.well_formed), lambda record: record.id
    )

    def is_first_in_batch(record):
        return not any(
            o.batch_id == record.batch_id and o.record_id < record.record_id
            for o in records_by_id[record.id]
        )

    def classify(record):
        if not record.well_formed:
            return record.status
        if not is_first_in_batch(record):
            return "repeat_in_batch"
        earlier = (
            other
            for other in records_by_id[record.id]
            if other.batch_id < record.batch_id
        )
        if record.id in existing_ids or any(
            other.status == "usable" and is_first_in_batch(other) for other in earlier
        ):
            return "already_stored"
        return "new" if record.status == "usable" else "overflow"

    return {record: classify(record) for record in records}


def outcome(reason: str) -> str:
    return (
        "loaded"
        if reason == "new"
        else "error" if reason in ("not_object", "malformed", "overflow") else "skipped"
    )


def count_outcomes(reasons) -> dict[str, int]:
    counts = Counter(map(outcome, reasons))
    return {
        "extracted": counts.total(),
        "loaded": counts["loaded"],
        "skipped": counts["skipped"],
        "errors": counts["error"],
    }


def loaded(records: list[Record], existing_ids=frozenset()) -> list[Record]:
    return [
        record
        for record, reason in classify_records(records, existing_ids).items()
        if reason == "new"
    ]


def deduplicate_by_id(records: list[Record], sort_key) -> list[Record]:
    """Return the first usable record for each id, ordered by `sort_key`."""
    usable_by_id = group_by(
        (record for record in records if record.status == "usable"),
        lambda record: record.id,
    )
    return [min(group, key=sort_key) for group in usable_by_id.values()]


def first_record_per_id(records: list[Record]) -> list[Record]:
    return deduplicate_by_id(records, lambda record: record.record_id)


def newest(records: list[Record]) -> list[Record]:
    return deduplicate_by_id(records, lambda record: (-record.news, -record.record_id))


def serialize_json(value, padding: str = "") -> str:
    match value:
        case JsonNumber(literal):
            return literal
        case dict():
            members = (
                f"{json.dumps(key)}:{padding}{serialize_json(item, padding)}"
                for key, item in value.items()
            )
            return "{" + f"{padding},".join(members) + padding + "}"
        case list():
            return (
                "["
                + f",{padding}".join(serialize_json(item, padding) for item in value)
                + "]"
            )
    return json.dumps(value, ensure_ascii=bool(padding))


def get_page_results(response: dict) -> list:
    results = get_nested(parse_json(response["body"]), "results")
    return (
        results if response["http_status"] == 200 and isinstance(results, list) else []
    )


def paginate(responses: list[dict]) -> tuple[list[list], str]:
    """Return a batch's accepted pages and the reason pagination stopped."""

    def is_terminal(response):
        is_invalid_json = (
            response["http_status"] == 200 and parse_json(response["body"]) is NOT_JSON
        )
        return (
            response["attempt"] in (1, 2, 3)
            and response["http_status"] not in (429, None)
            and not is_invalid_json
        )

    terminal = {
        r["page_no"]: r
        for r in sorted(filter(is_terminal, responses), key=lambda r: -r["attempt"])
    }
    stop_page = min(
        page
        for page in range(11)
        if page == 10 or page not in terminal or not get_page_results(terminal[page])
    )
    stop_conditions = {
        "limit": stop_page == 10,
        "missing": all(response["page_no"] != stop_page for response in responses),
        "exhausted": stop_page in terminal
        and terminal[stop_page]["http_status"] in (200, 404),
        "failed": True,
    }
    return [get_page_results(terminal[page]) for page in range(stop_page)], next(
        reason for reason in stop_conditions if stop_conditions[reason]
    )


def paged_batches(data) -> list[dict]:
    """Return the batches that landed as pages, with their search target's columns, accepted `pages` and `records`."""
    targets = {target["target_id"]: target for target in data["search_targets"]}
    responses_by_batch = group_by(
        data["response_pages"], lambda response: response["batch_id"]
    )
    batches = []
    for batch in data["extract_batches"]:
        if batch["landed_as"] == "pages" and batch["target_id"] in targets:
            pages, _ = paginate(responses_by_batch[batch["batch_id"]])
            records = [
                Record(pos, batch["batch_id"], serialize_json(value))
                for pos, value in enumerate(sum(pages, []))
            ]
            batches.append(
                batch
                | targets[batch["target_id"]]
                | {"pages": pages, "records": records}
            )
    return batches
