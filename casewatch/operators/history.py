"""Version history (SCD Type 2) of each report in a raw feed.

The feed may be heavily skewed towards one id, so an id's records are not all sorted in a single task. They are
compared within time blocks of about an hour, and only one summary per block is compared across the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewatch.functions import exprs
from casewatch.operators.records import (
    HEADER_COLUMNS,
    IS_USABLE,
    PATIENT_COLUMNS,
    clean_well_formed_records,
)
from casewatch.sources.scratch import materialize_lookup, materialize

# The sections of a record's content, in alphabetical order. Array order is ignored, but duplicates are significant.
CONTENT_EXPRS = {
    "drugs": "sort_array(drugs)",
    "patient": f"struct({', '.join(PATIENT_COLUMNS)})",
    "reactions": "sort_array(reactions)",
    "report": f"struct({', '.join(HEADER_COLUMNS)})",
}

_BLOCK_KEY = ["safety_report_id", "block"]
_WITHIN_BLOCK_WINDOW = (
    "(PARTITION BY safety_report_id, block ORDER BY fetched_at, record_id)"
)
_ACROSS_BLOCKS_WINDOW = "PARTITION BY safety_report_id ORDER BY block"


def build_report_versions(raw: DataFrame) -> DataFrame:
    """Return a row for each usable record that differs from the previous one with the same id: its 1-based `version`,
    content, `valid_from` and `valid_to`, number of `deliveries`, and the sections that `changed`.
    """
    records = materialize(
        clean_well_formed_records(raw)
        .where(IS_USABLE)
        .selectExpr(
            "safety_report_id",
            "record_id",
            "fetched_at",
            *(f"{CONTENT_EXPRS[section]} AS {section}" for section in CONTENT_EXPRS),
        )
    )
    ordered_digests = materialize(
        records.selectExpr(
            "safety_report_id",
            "record_id",
            "fetched_at",
            "shiftright(unix_micros(fetched_at), 32) AS block",
            f"array({', '.join(f'unhex(sha2(to_json({section}), 256))' for section in CONTENT_EXPRS)}) AS digests",
        ).selectExpr(
            "*",
            f"row_number() OVER {_WITHIN_BLOCK_WINDOW} AS place",
            f"lag(digests) OVER {_WITHIN_BLOCK_WINDOW} AS before",
        )
    )
    change_flags = "zip_with(digests, before, (new, old) -> new != old)"
    section_names = ", ".join(f"'{section}'" for section in CONTENT_EXPRS)
    versions = (
        ordered_digests.where("NOT digests <=> before")
        .join(materialize_lookup(_summarize_blocks(ordered_digests)), _BLOCK_KEY)
        .selectExpr(
            "* EXCEPT (before)",
            "coalesce(before, last_before) AS before",
            "records_before + place AS number",
        )
        .where("NOT digests <=> before")
        .selectExpr(
            "record_id",
            f"int(versions_before + row_number() OVER {_WITHIN_BLOCK_WINDOW}) AS version",
            f"coalesce(lead(fetched_at) OVER {_WITHIN_BLOCK_WINDOW}, next.fetched_at) AS valid_to",
            f"coalesce(lead(number) OVER {_WITHIN_BLOCK_WINDOW}, next.number, records + 1) - number AS deliveries",
            f"filter(array({section_names}), (name, at) -> {change_flags}[at]) AS changed",
        )
    )
    return records.withColumnRenamed("fetched_at", "valid_from").join(
        versions, "record_id"
    )


def _summarize_blocks(ordered_digests: DataFrame) -> DataFrame:
    """Return each block's preceding digests, record and version offsets, its id's record count and `next` version."""
    return (
        ordered_digests.groupBy(*_BLOCK_KEY)
        .agg(
            *exprs(
                "count(*) AS size",
                "min(struct(place, fetched_at, digests)) AS first",
                "max_by(digests, place) AS last",
                "count_if(digests != before) AS changes",
                "min(struct(place, fetched_at, digests)) FILTER (WHERE digests != before) AS first_change",
            )
        )
        .selectExpr(
            "*",
            f"lag(last) OVER ({_ACROSS_BLOCKS_WINDOW}) AS last_before",
            f"sum(size) OVER ({_ACROSS_BLOCKS_WINDOW}) - size AS records_before",
        )
        .selectExpr(
            "*",
            "changes + int(NOT first.digests <=> last_before) AS versions",
            "IF(first.digests <=> last_before, first_change, first) AS opening",
        )
        .selectExpr(
            "*",
            f"""min(IF(opening IS NULL, NULL, struct(records_before + opening.place AS number, opening.fetched_at)))
                OVER ({_ACROSS_BLOCKS_WINDOW} DESC) AS coming""",
        )
        .selectExpr(
            *_BLOCK_KEY,
            "last_before",
            "records_before",
            f"sum(versions) OVER ({_ACROSS_BLOCKS_WINDOW}) - versions AS versions_before",
            "sum(size) OVER (PARTITION BY safety_report_id) AS records",
            f"lead(coming) OVER ({_ACROSS_BLOCKS_WINDOW}) AS next",
        )
    )
