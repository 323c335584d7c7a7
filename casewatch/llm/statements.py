"""DuckDB equivalents of the `queries` that can be expressed in SQL, run against a `documents` table."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id,
           max(doc_id) OVER copies AS keep_id,
           count(*) OVER copies AS group_size,
           doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
           sha256(content) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS content FROM documents)
    WINDOW copies AS (PARTITION BY content)
"""
