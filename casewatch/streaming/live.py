"""Streaming jobs. Each takes streams from any source and a folder for its checkpoint and result table.

Reports often arrive years late, so only the alerts use a watermark. The other jobs never drop late rows or
expire ids. Per-id state is kept on disk, in a stored table or in RocksDB, never on the heap.
Sinks are idempotent: each commits its progress together with its rows, so a restart creates no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from casewatch.codes import IS_SUSPECT
from casewatch.functions import documents, exprs
from casewatch.operators.admission import first_arrival_wins
from casewatch.operators.cohorts import (
    KPI_AGGREGATES,
    KPI_COLUMNS,
    KPI_COUNTS,
    join_watchlist_kpis,
)
from casewatch.operators.loading import Load
from casewatch.operators.matching import match_watchlist
from casewatch.operators.pages import get_pagination_state, parse_responses
from casewatch.operators.records import (
    IS_USABLE,
    STATUSES,
    SUSPECT_NAMES,
    validate_records,
    clean_well_formed_records,
)
from casewatch.sources.results import CountTable, KeyedTable, ResultTable
from casewatch.sources.scratch import materialize
from casewatch.sources.store import Store

# A report and its drug rows are stored within this time of each other.
ALERT_WINDOW = "1 hour"

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class LiveJob:
    """A streaming job: a stream of `changes`, a `sink` for each micro-batch, and a reader for the current `result`."""

    changes: DataFrame
    sink: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    root: str
    output_mode: str = "update"
    state_on_disk: bool = False

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. Runs as fast as possible without a trigger such as `processingTime="1 minute"`."""
        writer = self.changes.writeStream.outputMode(self.output_mode).foreachBatch(
            self.sink
        )
        writer = writer.trigger(**trigger) if trigger else writer
        # A query copies the session config on start, so the state store provider can be restored immediately.
        conf = self.changes.sparkSession.conf
        with _QUERY_START_LOCK:
            original_provider = conf.get(_STATE_PROVIDER)
            conf.set(
                _STATE_PROVIDER,
                _ROCKSDB_PROVIDER if self.state_on_disk else original_provider,
            )
            try:
                return writer.start(checkpointLocation=f"{self.root}/checkpoint")
            finally:
                conf.set(_STATE_PROVIDER, original_provider)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def load_reports(raw_reports: DataFrame, store: Store, root: str) -> LiveJob:
    """Append the first usable record for each new id to the store. Every micro-batch is an audited `Load`."""
    return LiveJob(
        raw_reports,
        partial(_load_micro_batch, store),
        lambda: store.tables().reports,
        root,
        "append",
    )


def load_and_withdraw(
    raw_reports: DataFrame, withdrawals: DataFrame, store: Store, root: str
) -> LiveJob:
    """Like `load_reports`, but also apply permanent withdrawals. Uses one query because a store is single-writer."""

    def process_batch(batch_df: DataFrame, sequence: int) -> None:
        store.withdraw(batch_df.where("safety_report_id IS NOT NULL"), lasting=True)
        _load_micro_batch(store, batch_df.where("record_id IS NOT NULL"), sequence)

    combined_stream = raw_reports.unionByName(
        withdrawals.select("safety_report_id"), allowMissingColumns=True
    )
    return LiveJob(
        combined_stream, process_batch, lambda: store.tables().reports, root, "append"
    )


def page_intake(pages: DataFrame, root: str) -> LiveJob:
    """Track each batch's pagination state, tolerating late, duplicate and out-of-order pages."""
    return _build_upsert_job(
        get_pagination_state(parse_responses(pages, documents.NUMBERS_AS_VALUES)).drop(
            "kept"
        ),
        "batch_id",
        root,
    )


def intake_health(raw_reports: DataFrame, root: str) -> LiveJob:
    """Count records per UTC hour of `fetched_at`, in total and by status."""
    hour = "timestamp_micros(unix_micros(fetched_at) - pmod(unix_micros(fetched_at), 3600000000)) AS hour_start"
    counts = (
        "count(*) AS records",
        *(f"count_if(status = '{status}') AS {status}" for status in STATUSES),
    )
    return _build_upsert_job(
        validate_records(raw_reports).groupBy(expr(hour)).agg(*exprs(*counts)),
        "hour_start",
        root,
    )


def report_versions(raw_reports: DataFrame, root: str) -> LiveJob:
    """Track each id's delivery count and times, latest record, and whether it became serious since its first record."""
    versions = (
        clean_well_formed_records(raw_reports)
        .selectExpr(
            "safety_report_id",
            "record_id",
            "fetched_at",
            "receipt_date",
            "serious IS TRUE AS serious",
        )
        .groupBy("safety_report_id")
        .agg(
            *exprs(
                "count(*) AS deliveries",
                "min(fetched_at) AS first_seen",
                "max(fetched_at) AS last_seen",
                "max(struct(receipt_date, record_id, serious)) AS newest",
                "min_by(serious, record_id) AS was_serious",
            )
        )
        .selectExpr(
            "safety_report_id",
            "deliveries",
            "first_seen",
            "last_seen",
            "newest.record_id AS latest_record_id",
            "newest.receipt_date AS latest_receipt_date",
            "newest.serious AND NOT was_serious AS turned_serious",
        )
    )
    return replace(
        _build_upsert_job(versions, "safety_report_id", root), state_on_disk=True
    )


def drug_kpis(
    drugs: DataFrame, reports: DataFrame, watchlist: DataFrame, root: str
) -> LiveJob:
    """Maintain exact KPIs for each watched drug by joining streaming drug rows to a static reports table."""
    table = CountTable(
        drugs.sparkSession, f"{root}/table", {"slug": "string"}, list(KPI_COUNTS)
    )

    def compute_deltas(new_members: DataFrame) -> DataFrame:
        # Rows in a micro-batch belong to reports of similar age, so this range filter skips most files.
        min_id, max_id = (
            new_members.selectExpr("min(report_id)", "max(report_id)").fillna(0).first()
        )
        reports_in_range = reports.where(f"report_id BETWEEN {min_id}L AND {max_id}L")
        return (
            new_members.join(reports_in_range, "report_id")
            .groupBy("slug")
            .agg(*exprs(*KPI_AGGREGATES))
        )

    def process_batch(batch_df: DataFrame, sequence: int) -> None:
        table.count_new(
            match_watchlist(batch_df, watchlist).select("slug", "report_id"),
            compute_deltas,
        )

    def read_kpis() -> DataFrame:
        return join_watchlist_kpis(table.rows(), watchlist).select("slug", *KPI_COLUMNS)

    return LiveJob(drugs, process_batch, read_kpis, root, "append")


def quarterly_timeline(
    raw_reports: DataFrame, watchlist: DataFrame, root: str
) -> LiveJob:
    """Count suspect drug rows per watched drug and quarter, using only each id's first usable record."""
    table = CountTable(
        raw_reports.sparkSession,
        f"{root}/table",
        {"slug": "string", "quarter": "date"},
        ["n"],
    )
    report_expr = f"struct(trunc(receipt_date, 'quarter') AS quarter, {SUSPECT_NAMES} AS suspects) AS report"
    usable_records = (
        clean_well_formed_records(raw_reports)
        .where(IS_USABLE)
        .selectExpr("safety_report_id", "record_id", report_expr)
    )

    def process_batch(records: DataFrame, sequence: int) -> None:
        first_records = materialize(
            records.groupBy("safety_report_id").agg(
                expr("min_by(report, record_id) AS report")
            )
        )

        def compute_deltas(new_ids: DataFrame) -> DataFrame:
            dated_records = first_records.join(new_ids, "safety_report_id").where(
                "report.quarter IS NOT NULL"
            )
            return match_watchlist(
                dated_records.selectExpr(
                    "report.quarter", "1L AS n", "inline(report.suspects)"
                ),
                watchlist,
            )

        table.count_new(first_records.select("safety_report_id"), compute_deltas)

    return LiveJob(usable_records, process_batch, table.rows, root, "append")


def fatal_alerts(
    reports: DataFrame,
    drugs: DataFrame,
    watchlist: DataFrame,
    root: str,
    watermark_delay: str = "1 hour",
) -> LiveJob:
    """Emit one alert per fatal report and suspect watched drug.

    Each stream must be ordered by `created_at` to within `watermark_delay`, but either may lag the other by any amount.
    Drug rows are deduplicated before the join, and state is evicted once both watermarks have passed it.
    """
    report_columns = ("safety_report_id", "receipt_date", "reporter_country")
    fatal_reports = (
        reports.withWatermark("created_at", watermark_delay)
        .where("serious_death")
        .select("report_id", *report_columns, "created_at")
    )
    suspect_drugs = (
        match_watchlist(drugs.where(IS_SUSPECT), watchlist)
        .selectExpr("slug", "report_id AS listed_in", "created_at AS listed_at")
        .withWatermark("listed_at", watermark_delay)
        .dropDuplicates()
    )
    window = f"INTERVAL {ALERT_WINDOW}"
    join_expr = f"listed_in = report_id AND listed_at >= created_at - {window} AND listed_at <= created_at + {window}"
    alerts = (
        fatal_reports.join(suspect_drugs, expr(join_expr))
        .select("slug", *fatal_reports.columns)
        .dropDuplicates(["slug", "report_id", "created_at"])
        .select("slug", *report_columns)
    )
    table = ResultTable(reports.sparkSession, f"{root}/table", dict(alerts.dtypes))
    return LiveJob(alerts, table.apply, table.rows, root, "append")


def _build_upsert_job(aggregated_df: DataFrame, key: str, root: str) -> LiveJob:
    table = KeyedTable(
        aggregated_df.sparkSession, f"{root}/table", dict(aggregated_df.dtypes), key
    )
    return LiveJob(aggregated_df, table.apply, table.rows, root)


def _load_micro_batch(store: Store, records: DataFrame, sequence: int) -> None:
    # The query id is stored in the checkpoint, so batches from a new checkpoint are not mistaken for retries.
    query_id = records.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    Load(
        store,
        records,
        rule=first_arrival_wins,
        name=f"stream-{query_id}",
        sequence=sequence,
    ).run()
