"""Extract ordered batches of raw records from saved paginated API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewatch.functions import documents, exprs
from casewatch.sources.scratch import materialize_lookup, materialize

# Maximum pages requested per extraction, and maximum attempts per page.
MAX_PAGES = 10
MAX_ATTEMPTS = 3

RESPONSE_KEY = ["batch_id", "page_no", "attempt"]


def filter_requested_responses(
    pages: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Keep responses within the page and attempt limits. Other responses cannot affect the result."""
    return pages.where(
        f"page_no BETWEEN 0 AND {max_pages - 1} AND attempt BETWEEN 1 AND {MAX_ATTEMPTS}"
    )


def parse_responses(
    pages: DataFrame, numbers: str | None = documents.NUMBERS_RESTORABLE
) -> DataFrame:
    """Parse each response into a `failed` flag, a `results` array of JSON strings, and its `size`.

    A response is a retryable failure if it has no HTTP status, was rate limited, or has status 200 with a body that
    is not valid JSON. Only responses with status 200 have results.
    """
    results_expr = documents.value_at(".results", "array<variant>")
    return documents.with_parsed_document(
        pages, "IF(http_status = 200, body, NULL)", numbers
    ).selectExpr(
        *RESPONSE_KEY,
        "http_status",
        "http_status IS NULL OR http_status = 429 OR (http_status = 200 AND document IS NULL) AS failed",
        f"coalesce(array_size({documents.value_at('.results', 'array<struct<>>')}), 0) AS size",
        f"transform({results_expr}, element -> {documents.to_json_text('element')}) AS results",
    )


def get_pagination_state(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return `pages_kept`, `records`, `stopped_by` and `kept` (the response used for each kept page) per batch.

    Each page uses its first attempt that didn't fail. Pages are kept from page 0 until the first empty, failed or
    missing page. The aggregate is one minimum per page, so it has a fixed size, is unaffected by duplicates and
    ordering, and can also serve as streaming state.
    """
    response_expr = f"struct(failed OR attempt NOT BETWEEN 1 AND {MAX_ATTEMPTS} AS void, attempt, http_status, size)"
    best_response_exprs = ", ".join(
        f"min(IF(page_no = {page_no}, answer, NULL))" for page_no in range(max_pages)
    )
    first_gap_expr = "array_position(transform(pages, page -> page IS NULL OR page.void OR page.size = 0), true)"
    return (
        responses.selectExpr("batch_id", "page_no", f"{response_expr} AS answer")
        .groupBy("batch_id")
        .agg(*exprs(f"array({best_response_exprs}) AS pages"))
        .selectExpr(
            "*",
            f"CAST(coalesce(nullif({first_gap_expr}, 0) - 1, {max_pages}) AS int) AS pages_kept",
        )
        .selectExpr(
            "*", "slice(pages, 1, pages_kept) AS kept", "get(pages, pages_kept) AS next"
        )
        .selectExpr(
            "batch_id",
            "pages_kept",
            f"{_count_records('kept')} AS records",
            f"""CASE WHEN pages_kept = {max_pages} THEN 'limit'
                     WHEN next IS NULL THEN 'missing'
                     WHEN NOT next.void AND next.http_status IN (200, 404) THEN 'exhausted'
                     ELSE 'failed' END AS stopped_by""",
            "kept",
        )
    )


def extract_page_records(
    batches: DataFrame, pages: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Extract the records of the given batches, parsing each saved response once.

    Returns `batch_id`, `record_id` (the 0-based position in the batch) and `payload`.
    """
    requested = (
        filter_requested_responses(pages, max_pages)
        .join(batches, "batch_id", "left_semi")
        .dropDuplicates(RESPONSE_KEY)
    )
    responses = materialize(parse_responses(requested))
    page_offsets = materialize_lookup(
        get_pagination_state(responses, max_pages)
        .selectExpr(
            "batch_id", "kept", "posexplode(kept.attempt) AS (page_no, attempt)"
        )
        .selectExpr(
            *RESPONSE_KEY,
            f"{_count_records('slice(kept, 1, page_no)')} AS records_before",
        )
    )
    return (
        responses.join(page_offsets, RESPONSE_KEY)
        .selectExpr(
            "batch_id", "records_before", "posexplode(results) AS (pos, payload)"
        )
        .selectExpr("batch_id", "records_before + pos AS record_id", "payload")
    )


def _count_records(pages_expr: str) -> str:
    return f"aggregate({pages_expr}, 0L, (total, page) -> total + page.size)"
