"""Deduplication rules that decide which record of a report is loaded into the store.

A rule takes inspected records, keyed by `batch_id` and `record_id`, and the stored reports. It returns a
row for each record it does not skip, with a `reason`: `new`, `followup` (with the `report_id` it replaces) or
`overflow`. Duplicates are removed by aggregation, which combines them before the shuffle, and verdicts are joined
back to the records on their unique key. The rules therefore tolerate any skew in ids or batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casewatch.functions import exprs
from casewatch.operators.records import IS_UNREADABLE, IS_USABLE, IS_WELL_FORMED

DedupRule = Callable[[DataFrame, DataFrame], DataFrame]

RECORD_KEY = ["batch_id", "record_id"]


def deduplicate_within_batch(records: DataFrame) -> DataFrame:
    """Keep the first well-formed record per id and batch. Later ones are dropped even if the first `overflows`."""
    return (
        records.where(IS_WELL_FORMED)
        .groupBy("safety_report_id", "batch_id")
        .agg(
            *exprs(
                "min(record_id) AS record_id",
                "min_by(status = 'overflow', record_id) AS overflows",
            )
        )
    )


def deduplicate_across_batches(candidates: DataFrame) -> DataFrame:
    """Keep the earliest non-overflowing row per id from the output of `deduplicate_within_batch`."""
    return (
        candidates.where("NOT overflows")
        .groupBy("safety_report_id")
        .agg(
            *exprs(
                "min(batch_id) AS batch_id", "min_by(record_id, batch_id) AS record_id"
            )
        )
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest usable record per id by `receipt_date` (null is earliest), breaking ties by last arrival."""
    return (
        records.where(IS_USABLE)
        .groupBy("safety_report_id")
        .agg(
            expr(
                "max(struct(receipt_date AS feed_date, record_id, batch_id)) AS newest"
            )
        )
        .select("safety_report_id", "newest.*")
    )


def is_later(date: str, other_date: str) -> str:
    """Build a SQL predicate that checks whether `date` is after `other_date`, treating null as the earliest."""
    return f"({date} IS NOT NULL AND ({other_date} IS NULL OR {date} > {other_date}))"


def first_batch_wins(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Insert new ids only, as if the batches were loaded sequentially.

    An overflowing candidate is an error unless its id was already stored before its batch.
    """
    candidates = deduplicate_within_batch(records).join(
        stored, "safety_report_id", "left_anti"
    )
    inserts = deduplicate_across_batches(candidates)
    loaded = inserts.selectExpr(
        "safety_report_id AS loaded_id", "batch_id AS loaded_by"
    )
    rejected = candidates.where("overflows").join(
        loaded,
        expr("safety_report_id = loaded_id AND loaded_by < batch_id"),
        "left_anti",
    )
    return _verdicts(inserts, "new").union(_verdicts(rejected, "overflow"))


def first_arrival_wins(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Insert new ids only, keeping the first usable record to arrive (lowest `record_id`) regardless of batch."""
    inserts = (
        records.where(IS_USABLE)
        .groupBy("safety_report_id")
        .agg(
            *exprs(
                "min_by(batch_id, record_id) AS batch_id", "min(record_id) AS record_id"
            )
        )
        .join(stored, "safety_report_id", "left_anti")
    )
    return _verdicts(inserts, "new").union(_overflow_verdicts(records))


def newest_wins(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert the latest record per id, replacing a stored report only if that report is older."""
    upserts = (
        get_latest_records(records)
        .join(stored, "safety_report_id", "left")
        .where(f"report_id IS NULL OR {is_later('feed_date', 'receipt_date')}")
        .selectExpr(
            *RECORD_KEY,
            "IF(report_id IS NULL, 'new', 'followup') AS reason",
            "report_id",
        )
    )
    return upserts.union(_overflow_verdicts(records))


def with_outcomes(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each record's `reason` and `outcome` under `first_batch_wins`."""
    candidates = deduplicate_within_batch(records).selectExpr(
        *RECORD_KEY, "true AS is_candidate"
    )
    verdicts = first_batch_wins(records, stored).selectExpr(
        *RECORD_KEY, "reason AS verdict"
    )
    return (
        records.join(candidates, RECORD_KEY, "left")
        .join(verdicts, RECORD_KEY, "left")
        .selectExpr(
            *records.columns,
            f"""CASE WHEN NOT {IS_WELL_FORMED} THEN status
                     WHEN is_candidate THEN coalesce(verdict, 'already_stored')
                     ELSE 'repeat_in_batch' END AS reason""",
        )
        .selectExpr(
            "*",
            """CASE WHEN reason = 'new' THEN 'loaded'
                    WHEN reason IN ('not_object', 'malformed', 'overflow') THEN 'error'
                    ELSE 'skipped' END AS outcome""",
        )
    )


def clear_valid_payloads(inspected: DataFrame) -> DataFrame:
    """Null out the payloads of records that can't be rejected, to minimize the raw text passed downstream."""
    return inspected.withColumn(
        "payload", expr("IF(status IN ('usable', 'no_id'), NULL, payload)")
    )


def get_rejected_records(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the records that count as errors, with their status as `reason`."""
    unreadable = records.where(IS_UNREADABLE)
    overflow_verdicts = verdicts.where("reason = 'overflow'")
    overflow_records = records.where("status = 'overflow'").join(
        overflow_verdicts, RECORD_KEY, "left_semi"
    )
    return unreadable.unionByName(overflow_records).withColumnRenamed(
        "status", "reason"
    )


def _verdicts(records: DataFrame, reason: str) -> DataFrame:
    return records.selectExpr(
        *RECORD_KEY, f"'{reason}' AS reason", "CAST(NULL AS bigint) AS report_id"
    )


def _overflow_verdicts(records: DataFrame) -> DataFrame:
    return _verdicts(records.where("status = 'overflow'"), "overflow")
