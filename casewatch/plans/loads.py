"""Entry points for loading the store. `out` is the store directory; its raw archive is in `out/archive`.

Loads never truncate a store. If `out` has no store yet, an initial load creates an empty one, and an incremental
job initializes it as a working copy of the source tables. The source is never modified unless it is passed as `out`.

Pass a `name` to make a load resumable: rerunning it with the same name completes any remaining work.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from casewatch.functions import exprs
from casewatch.operators.admission import (
    RECORD_KEY,
    is_later,
    get_latest_records,
    newest_wins,
)
from casewatch.operators.loading import Load
from casewatch.operators.pages import MAX_PAGES, extract_page_records
from casewatch.operators.records import clean_well_formed_records
from casewatch.operators.search import search_records
from casewatch.plans.extraction import (
    archive_batches,
    export_dumps,
    get_latest_batches,
    get_paged_batches,
)
from casewatch.schemas import CHILD_TABLES
from casewatch.session import parallel_map, run_concurrently
from casewatch.sources.archive import Archive
from casewatch.sources.dumps import read_dumps
from casewatch.sources.files import unique_name
from casewatch.sources.scratch import materialize_lookup, materialize, new_scratch_path
from casewatch.sources.store import Store
from casewatch.sources.tables import Source, Tables, open_tables, ensure_min_partitions

log = logging.getLogger(__name__)

_RUN_COUNTS = (
    "rows_extracted AS extracted",
    "rows_loaded AS loaded",
    "rows_skipped AS skipped",
    "rows_errored AS errors",
)


def full_load(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    name: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Extract the main targets from saved pages, archive them and load them into the store in batch order.

    Returns the row counts per batch and logs the totals.
    """
    tables = open_tables(spark, source)
    batches = get_paged_batches(tables, tables.search_targets.where("phase = 'main'"))
    records = materialize(
        extract_page_records(batches, tables.response_pages, max_pages)
    )
    load = _archive_and_load(Store(spark, out).or_empty(), batches, records, name)
    log.info("full load into %s: %s", load.store.root, load.totals())
    return load.runs().selectExpr("batch_id", "drug_name", *_RUN_COUNTS)


def topup_load(
    spark: SparkSession, source: Source, out: str | None = None, name: str | None = None
) -> DataFrame:
    """Search the raw reports for the top-up targets' names, archive the matches, and insert the new ones.

    Targets are processed in order, one batch each. Returns the row counts per target.
    """
    tables = open_tables(spark, source)
    targets = tables.search_targets.where("phase = 'topup'")
    load = run_top_up(Store(spark, out).or_working_copy(tables), tables, targets, name)
    return load.runs().selectExpr("batch_id AS target_id", "drug_name", *_RUN_COUNTS)


def load_dump_files(
    spark: SparkSession,
    source: Source,
    dumps: str | None = None,
    out: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Load the `<brand>_raw.json` files under the `dumps` directory, with one batch and audit log entry per brand.

    If `dumps` is omitted, the source's raw reports are first exported in that format. Returns the new runs with
    the number of drug and reaction rows each one wrote.
    """
    tables = open_tables(spark, source)
    records, batches = read_dumps(
        spark, dumps or export_dumps(tables, new_scratch_path(spark, "dumps"))
    )
    load = Load(
        Store(spark, out).or_working_copy(tables), records, batches=batches, name=name
    ).run()
    child_counts = (
        with_child_counts(load.store.tables(), "drugs", "reactions")
        .groupBy("etl_run_id")
        .agg(
            *exprs("sum(drug_rows) AS drug_rows", "sum(reaction_rows) AS reaction_rows")
        )
    )
    count_cols = (
        "rows_extracted",
        "rows_loaded",
        "rows_skipped",
        "rows_errored",
        "drug_rows",
        "reaction_rows",
    )
    return (
        load.runs()
        .join(child_counts, "etl_run_id", "left")
        .select("drug_name", "endpoint", "status", *count_cols)
        .fillna(0)
    )


def load_raw_batches(
    spark: SparkSession, source: Source, out: str | None = None, name: str | None = None
) -> DataFrame:
    """Validate, deduplicate, clean and store all raw reports. Returns one row per loaded report."""
    load = Load(
        Store(spark, out), open_tables(spark, source).raw_reports, name=name
    ).run()
    store_tables = load.store.tables()
    return (
        with_child_counts(store_tables, "drugs", "reactions")
        .join(store_tables.patients, "report_id")
        .join(load.runs(), "etl_run_id")
        .select(
            "safety_report_id",
            "batch_id",
            "receipt_date",
            "serious",
            "age_years",
            "sex",
            "drug_rows",
            "reaction_rows",
        )
    )


def incremental_load(
    spark: SparkSession, source: Source, out: str | None = None, name: str | None = None
) -> DataFrame:
    """Insert raw reports with unseen ids under new surrogate keys. Returns one row per report, existing or new."""
    tables = open_tables(spark, source)
    store = Store(spark, out).or_working_copy(tables)
    previous_snapshot = store.tables()
    Load(store, tables.raw_reports, name=name).run()
    reports = with_is_new(
        with_child_counts(store.tables(), *CHILD_TABLES), previous_snapshot
    )
    return reports.select(
        "safety_report_id",
        "report_id",
        "is_new",
        "patient_rows",
        "drug_rows",
        "reaction_rows",
    )


def upsert_followups(
    spark: SparkSession, source: Source, out: str | None = None, name: str | None = None
) -> DataFrame:
    """Upsert the raw feed: a later follow-up replaces the stored report and its child rows under the same key.

    Returns one row per report in the resulting store, indicating whether it was inserted, replaced or kept.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out).or_working_copy(tables)
    previous_snapshot = store.tables()
    load = Load(store, tables.raw_reports, rule=newest_wins, name=name).run()
    return (
        with_is_new(
            with_child_counts(store.tables(), "drugs", "reactions"), previous_snapshot
        )
        .join(
            load.runs().selectExpr("etl_run_id", "true AS written"),
            "etl_run_id",
            "left",
        )
        .selectExpr(
            "safety_report_id",
            "CASE WHEN is_new THEN 'inserted' WHEN written THEN 'replaced' ELSE 'kept' END AS action",
            "receipt_date",
            "serious",
            "drug_rows",
            "reaction_rows",
        )
    )


def run_audit_log(
    spark: SparkSession, source: Source, out: str | None = None, name: str | None = None
) -> DataFrame:
    """Load every batch that landed as records, including empty ones, and return the runs from the audit log."""
    tables = open_tables(spark, source)
    delivered_batches = tables.raw_reports.selectExpr(
        "batch_id", "true AS delivered"
    ).distinct()
    batches = (
        tables.extract_batches.join(delivered_batches, "batch_id", "left")
        .where("delivered OR landed_as = 'records'")
        .join(tables.search_targets, "target_id", "left")
        .selectExpr("batch_id", "brand AS drug_name")
    )
    load = Load(
        Store(spark, out).or_working_copy(tables),
        tables.raw_reports,
        batches=batches,
        name=name,
    ).run()
    return load.runs().select(
        "batch_id",
        "drug_name",
        "endpoint",
        "rows_extracted",
        "rows_loaded",
        "rows_skipped",
        "rows_errored",
        "status",
        "error_message",
        "started_at",
        "completed_at",
    )


def resume_interrupted_load(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt a load between two table writes, then resume it from its on-disk state.

    While interrupted, the audit log shows the runs as started and none of their rows are visible to readers. The
    resumed load reuses the two completed tables. Returns the final store's row counts per batch.
    """
    raw_reports = open_tables(spark, source).raw_reports
    store = Store(spark, out)
    name = unique_name("recovery-drill")
    interrupted_load = Load(store, raw_reports, name=name).start()
    parallel_map(spark, interrupted_load.write, ["reports", "patients"])

    reopened_store = Store(spark, store.root)
    unfinished_count = reopened_store.audit_log().where("status = 'started'").count()
    log.info(
        "stopped with %d unfinished runs and %d visible reports",
        unfinished_count,
        reopened_store.tables().reports.count(),
    )
    resumed_load = Load(reopened_store, raw_reports, name=name).run()

    count_cols = ["report_rows", "patient_rows", "drug_rows", "reaction_rows"]
    counts_per_run = (
        with_child_counts(reopened_store.tables(), *CHILD_TABLES)
        .withColumn("report_rows", lit(1))
        .groupBy("etl_run_id")
        .agg(*exprs(*(f"sum({column}) AS {column}" for column in count_cols)))
    )
    return (
        resumed_load.runs()
        .join(counts_per_run, "etl_run_id", "left")
        .groupBy("batch_id")
        .agg(
            *exprs(
                *(f"coalesce(sum({column}), 0) AS {column}" for column in count_cols)
            ),
            expr("count_if(status = 'complete') AS complete_runs"),
        )
    )


def missed_followups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored reports with a later follow-up in the feed that an insert-only load would discard.

    Each row shows whether the latest record makes the report serious or fatal, and which reaction terms it adds.
    """
    tables = open_tables(spark, source)
    records = materialize(
        clean_well_formed_records(tables.raw_reports).selectExpr(
            *RECORD_KEY,
            "safety_report_id",
            "status",
            "receipt_date",
            "serious AS now_serious",
            "serious_death AS now_fatal",
            "array_compact(reactions.reaction_term) AS terms",
        )
    )
    followups = materialize(
        get_latest_records(records)
        .join(tables.reports, "safety_report_id")
        .where(is_later("feed_date", "receipt_date"))
        .join(
            records.select(*RECORD_KEY, "now_serious", "now_fatal", "terms"), RECORD_KEY
        )
        .selectExpr(
            "report_id",
            "terms",
            "safety_report_id",
            "record_id",
            "receipt_date AS stored_date",
            "feed_date",
            "now_serious IS TRUE AND serious IS NOT TRUE AS became_serious",
            "now_fatal IS TRUE AND serious_death IS NOT TRUE AS became_fatal",
        )
    )
    # Collect only terms that also appear in the follow-up, so the array size is bounded by that record.
    followup_terms = followups.selectExpr(
        "report_id", "explode(terms) AS reaction_term"
    )
    existing_terms = (
        tables.reactions.join(
            followup_terms, ["report_id", "reaction_term"], "left_semi"
        )
        .groupBy("report_id")
        .agg(expr("collect_set(reaction_term) AS known"))
    )
    return followups.join(existing_terms, "report_id", "left").selectExpr(
        "* EXCEPT (report_id, terms, known)",
        "sort_array(array_except(terms, coalesce(known, array()))) AS new_terms",
    )


def run_top_up(
    store: Store, tables: Tables, targets: DataFrame, name: str | None = None
) -> Load:
    """Search the raw reports for the targets, then archive and load the matches, one batch per target."""
    matches = materialize_lookup(
        search_records(tables.raw_reports, targets).selectExpr(
            "target_id AS batch_id", "record_id"
        )
    )
    records = materialize(
        tables.raw_reports.select("record_id", "payload").join(matches, "record_id")
    )
    return _archive_and_load(
        store, targets.selectExpr("target_id AS batch_id", "brand"), records, name
    )


def with_child_counts(
    tables: Tables, *child_tables: str, reports: DataFrame | None = None
) -> DataFrame:
    """Add a row count column per child table (e.g. `drug_rows`) to `reports`, which defaults to all reports."""
    reports = tables.reports if reports is None else reports
    count_cols = {table: f"{table.removesuffix('s')}_rows" for table in child_tables}
    child_rows = reduce(
        DataFrame.union,
        (
            tables[table].selectExpr("report_id", f"'{table}' AS child")
            for table in child_tables
        ),
    )
    counts = child_rows.groupBy("report_id").agg(
        *exprs(
            *(
                f"count_if(child = '{table}') AS {count_cols[table]}"
                for table in count_cols
            )
        )
    )
    return reports.join(counts, "report_id", "left").fillna(
        0, list(count_cols.values())
    )


def with_is_new(reports: DataFrame, previous_snapshot: Tables) -> DataFrame:
    """Add an `is_new` flag marking reports that are absent from the previous snapshot of the store."""
    existing_reports = previous_snapshot.reports.selectExpr(
        "report_id", "false AS is_new"
    )
    return reports.join(existing_reports, "report_id", "left").fillna(True, ["is_new"])


def _archive_and_load(
    store: Store, batches: DataFrame, records: DataFrame, name: str | None
) -> Load:
    """Archive and load the materialized `records` concurrently. `batches` must have `batch_id` and `brand`."""
    archive = Archive(store.spark, f"{store.root}/archive")
    runs = batches.selectExpr("batch_id", "brand AS drug_name")
    load = Load(
        store, ensure_min_partitions(records, *RECORD_KEY), batches=runs, name=name
    )
    run_concurrently(
        store.spark,
        lambda: archive_batches(archive, get_latest_batches(batches), records),
        load.run,
    )
    return load
