"""Extract ordered batches of raw records from saved response pages, a dump search, or an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casewatch.functions import documents
from casewatch.operators.numbering import with_running_totals
from casewatch.operators.pages import (
    RESPONSE_KEY,
    MAX_PAGES,
    extract_page_records,
    get_pagination_state,
    parse_responses,
    filter_requested_responses,
)
from casewatch.operators.pairing import generate_pairs_within_groups
from casewatch.operators.records import IS_WELL_FORMED, parse_records, validate_records
from casewatch.operators.search import search_records
from casewatch.sources.archive import Archive
from casewatch.sources.dumps import write_dumps
from casewatch.sources.scratch import materialize_lookup, materialize
from casewatch.sources.tables import Source, Tables, open_tables


def scan_response_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each saved page into one row per element of `results`, regardless of page number or attempt.

    Pages saved more than once are deduplicated. A truncated body yields no rows, even for its complete records.
    """
    pages = (
        open_tables(spark, source)
        .response_pages.where("http_status = 200")
        .dropDuplicates(RESPONSE_KEY)
    )
    elements = parse_responses(pages).selectExpr(
        *RESPONSE_KEY, "posexplode(results) AS (pos, payload)"
    )
    return parse_records(elements).selectExpr(
        *RESPONSE_KEY, "pos", "is_object", "safety_report_id", "payload AS record"
    )


def extract_to_archive(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Paginate through every batch that landed as pages, and archive each brand's latest batch in `out`.

    Returns one row per batch with its retained page and record counts and whether it was archived.
    """
    tables = open_tables(spark, source)
    batches = get_paged_batches(tables, tables.search_targets)
    latest_batches = get_latest_batches(batches)
    # Extract records only for the archived batches. The rest only need counts, which avoids shuffling response bodies.
    archive_batches(
        Archive(spark, out),
        latest_batches,
        materialize(
            extract_page_records(latest_batches, tables.response_pages, max_pages)
        ),
    )
    responses = parse_responses(
        filter_requested_responses(tables.response_pages, max_pages),
        documents.NUMBERS_AS_VALUES,
    )
    pagination_state = get_pagination_state(responses, max_pages)
    return (
        batches.join(pagination_state, "batch_id", "left")
        .join(
            latest_batches.selectExpr("batch_id", "true AS archived"),
            "batch_id",
            "left",
        )
        .select("batch_id", "brand", "pages_kept", "records", "archived")
        .fillna({"pages_kept": 0, "records": 0, "archived": False})
    )


def extract_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Search the raw reports for every target's brand or generic name.

    Returns one row per target and matching record; `pos` is the zero-based arrival order within the target.
    """
    tables = open_tables(spark, source)
    matches = materialize(search_records(tables.raw_reports, tables.search_targets))
    numbered = with_running_totals(matches, "target_id", "record_id", {"pos": "1"})
    return numbered.select("target_id", "record_id", "pos", "by_brand", "by_generic")


def replay_archive(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Archive each batch of raw reports as JSON array files in `out`, and read the files back in order.

    Invalid JSON payloads cannot be written to an array and are dropped. All others round-trip as equal JSON values.
    """
    archive = Archive(spark, out, key="batch_id")
    archive.write(
        materialize(filter_json_records(open_tables(spark, source).raw_reports))
    )
    return validate_records(archive.read()).selectExpr(
        "batch_id",
        "pos",
        "safety_report_id",
        f"{IS_WELL_FORMED} AS well_formed",
        "payload AS record",
    )


def target_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Jaccard similarity of fetched report ids for each pair of search targets that share an id."""
    tables = open_tables(spark, source)
    target_reports = materialize(
        parse_records(tables.raw_reports)
        .where("safety_report_id IS NOT NULL")
        .join(tables.extract_batches, "batch_id")
        .selectExpr("safety_report_id", "target_id AS target")
        .distinct()
    )
    overlap = (
        generate_pairs_within_groups(target_reports, ["safety_report_id"], "target")
        .groupBy("target_a", "target_b")
        .agg(expr("count(*) AS shared_ids"))
    )
    for side in "ab":
        overlap = overlap.join(
            target_reports.groupBy("target")
            .count()
            .toDF(f"target_{side}", f"ids_{side}"),
            f"target_{side}",
        )
    return overlap.selectExpr(
        "target_a",
        "target_b",
        "ids_a",
        "ids_b",
        "shared_ids",
        "shared_ids / (ids_a + ids_b - shared_ids) AS jaccard",
    )


def export_dumps(tables: Tables, output_dir: str) -> str:
    """Write the raw reports that are valid JSON to the new directory `output_dir`, one dump per target brand."""
    brands = materialize_lookup(
        tables.extract_batches.join(tables.search_targets, "target_id").select(
            "batch_id", "brand"
        )
    )
    write_dumps(
        materialize(filter_json_records(tables.raw_reports).join(brands, "batch_id")),
        tables.search_targets,
        output_dir,
    )
    return output_dir


def filter_json_records(raw_reports: DataFrame) -> DataFrame:
    """Return `batch_id`, `record_id` and `payload` for raw reports that parse as any JSON value."""
    parsed = documents.with_parsed_document(
        raw_reports, "payload", documents.NUMBERS_AS_VALUES
    )
    return parsed.where("document IS NOT NULL").select(
        "batch_id", "record_id", "payload"
    )


def get_paged_batches(tables: Tables, targets: DataFrame) -> DataFrame:
    """Return `batch_id` and `brand` for the given targets' batches that landed as pages."""
    return (
        tables.extract_batches.where("landed_as = 'pages'")
        .join(targets, "target_id")
        .select("batch_id", "brand")
    )


def get_latest_batches(batches: DataFrame) -> DataFrame:
    """Return the highest `batch_id` for each `brand`."""
    return materialize_lookup(
        batches.groupBy("brand").agg(expr("max(batch_id) AS batch_id"))
    )


def archive_batches(
    archive: Archive, latest_batches: DataFrame, records: DataFrame
) -> None:
    """Overwrite each brand's archive with its latest batch, even if empty. `records` must be materialized."""
    archive.write(records.join(latest_batches, "batch_id"), keys=latest_batches)
