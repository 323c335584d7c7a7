"""Entry points that run the streaming jobs over all existing rows of a source.

Each replays its tables as streams in several increments, stopping and resuming the job after each one, and
returns the final result. `out` is a new folder for the landing folders, the checkpoint and the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.operators.instalments import NUM_INCREMENTS
from casewatch.operators.records import IS_USABLE, parse_records, validate_records
from casewatch.plans.loads import with_child_counts
from casewatch.schemas import CHILD_TABLES
from casewatch.sources.scratch import materialize_lookup
from casewatch.sources.store import Store
from casewatch.sources.tables import Source, open_tables
from casewatch.streaming import live
from casewatch.streaming.replay import Replay


def stream_load(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    instalments: int = NUM_INCREMENTS,
) -> DataFrame:
    """Stream the raw feed into a working copy of the store in `out/store`. Returns a row per appended report."""
    tables = open_tables(spark, source)
    replay = Replay(tables, ["raw_reports"], out, instalments)
    store = Store(spark, f"{replay.root}/store").or_working_copy(tables)
    replay.run(live.load_reports(replay.stream("raw_reports"), store, replay.root))
    store_tables = store.tables()
    return (
        with_child_counts(store_tables, "drugs", "reactions")
        .join(tables.reports, "report_id", "left_anti")
        .join(store_tables.patients, "report_id")
        .select(
            "safety_report_id",
            "receipt_date",
            "serious",
            "sex",
            "drug_rows",
            "reaction_rows",
        )
    )


def stream_lasting_withdrawals(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    instalments: int = NUM_INCREMENTS,
) -> DataFrame:
    """Stream the raw feed and withdrawals into a working copy in `out/store`, permanently blocking withdrawn ids.

    Returns each id's `state` and its final row counts in the store. A pre-existing report is `kept` or `removed`,
    a new one is `added` or `barred`, and a withdrawn id with no usable record received is `pending`.
    """
    tables = open_tables(spark, source)
    replay = Replay(tables, ["raw_reports", "withdrawals"], out, instalments)
    store = Store(spark, f"{replay.root}/store").or_working_copy(tables)
    replay.run(
        live.load_and_withdraw(
            replay.stream("raw_reports"),
            replay.stream("withdrawals"),
            store,
            replay.root,
        )
    )

    store_tables = store.tables()
    join_key = "safety_report_id"
    # Only withdrawn ids need revalidation; for all others, the store shows whether a usable record arrived.
    records = parse_records(tables.raw_reports).select(join_key, "payload")
    withdrawn_payloads = records.join(
        materialize_lookup(store.barred_ids()), join_key, "left_semi"
    ).select("payload")
    delivered_ids = (
        validate_records(withdrawn_payloads)
        .where(IS_USABLE)
        .selectExpr(join_key, "true AS delivered")
        .distinct()
    )
    withdrawn_ids = (
        store.barred_ids()
        .selectExpr(join_key, "true AS withdrawn")
        .join(delivered_ids, join_key, "left")
    )
    states = (
        tables.reports.selectExpr(join_key, "report_id AS former_id")
        .join(store_tables.reports.select(join_key, "report_id"), join_key, "full")
        .join(withdrawn_ids, join_key, "full")
        .selectExpr(
            join_key,
            """CASE WHEN former_id IS NOT NULL THEN IF(withdrawn, 'removed', 'kept')
                    WHEN withdrawn THEN IF(delivered, 'barred', 'pending')
                    ELSE 'added' END AS state""",
            "bigint(report_id IS NOT NULL) AS report_rows",
            "coalesce(report_id, former_id) AS report_id",
        )
    )
    return with_child_counts(store_tables, *CHILD_TABLES, reports=states).drop(
        "report_id"
    )


def stream_page_intake(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    instalments: int = NUM_INCREMENTS,
) -> DataFrame:
    """Track extraction progress as pages arrive: each batch's page count, record count and stop reason."""
    replay = Replay(open_tables(spark, source), ["response_pages"], out, instalments)
    return replay.run(live.page_intake(replay.stream("response_pages"), replay.root))


def stream_intake_health(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    instalments: int = NUM_INCREMENTS,
) -> DataFrame:
    """Monitor the raw feed with hourly counts of all records and of unusable records by reason."""
    replay = Replay(open_tables(spark, source), ["raw_reports"], out, instalments)
    return replay.run(live.intake_health(replay.stream("raw_reports"), replay.root))


def stream_report_versions(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    instalments: int = NUM_INCREMENTS,
) -> DataFrame:
    """Track each report id's delivery count, its latest version, and whether it became serious."""
    replay = Replay(open_tables(spark, source), ["raw_reports"], out, instalments)
    return replay.run(live.report_versions(replay.stream("raw_reports"), replay.root))


def stream_drug_kpis(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    instalments: int = NUM_INCREMENTS,
) -> DataFrame:
    """Update each watched drug's KPIs as drug rows arrive. The final result matches `kpis_by_drug`."""
    tables = open_tables(spark, source)
    replay = Replay(tables, ["drugs"], out, instalments)
    return replay.run(
        live.drug_kpis(
            replay.stream("drugs"), tables.reports, tables.watchlist, replay.root
        )
    )


def stream_quarterly_timeline(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    instalments: int = NUM_INCREMENTS,
) -> DataFrame:
    """Update each watched drug's quarterly trend from the raw feed, dropping duplicates and accepting late data."""
    tables = open_tables(spark, source)
    replay = Replay(tables, ["raw_reports"], out, instalments)
    return replay.run(
        live.quarterly_timeline(
            replay.stream("raw_reports"), tables.watchlist, replay.root
        )
    )


def stream_fatal_alerts(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    instalments: int = NUM_INCREMENTS,
) -> DataFrame:
    """Emit one alert per fatal report and suspect watched drug, as reports and drugs are stored."""
    tables = open_tables(spark, source)
    replay = Replay(tables, ["reports", "drugs"], out, instalments)
    return replay.run(
        live.fatal_alerts(
            replay.stream("reports"),
            replay.stream("drugs"),
            tables.watchlist,
            replay.root,
        )
    )
