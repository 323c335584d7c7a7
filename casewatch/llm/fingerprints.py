"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004), in DataFrame functions.

The lexicon is the terms in a band of inverse document frequency: common terms say nothing of a document, and rare
ones are mostly slips. A text's first signature hashes its sorted distinct terms of the lexicon. Each further one
hashes those of a random subset of the lexicon, so an edit only changes the signatures whose subsets it touches.
The subsets come in several sizes, which gives texts of any length some signatures of just a few terms.

Terms are runs of letters and digits of the lower-cased text, handled as 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from casewatch.llm.corpus import sanitize_text
from casewatch.sources.files import unique_name
from casewatch.sources.scratch import materialize

# A lexicon up to this size is sent to every task. A larger one is joined.
BROADCAST_TERMS = 1 << 19

# The signature of a subset of which a text has no term.
_EMPTY_SIGNATURE = ""


@dataclass(frozen=True)
class FingerprintConfig:
    """`subsets` of the lexicon are drawn at each of the `dilutions`; one of dilution n holds one term in n. A text
    with fewer than `min_terms` of the lexicon is signed by all its terms, lest unrelated short texts collide.
    """

    subsets: int = 16
    dilutions: tuple[int, ...] = (16, 64, 256, 1024)
    min_terms: int = 5


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 9.0
) -> DataFrame:
    """A stored table of each `term` with ln(documents / documents that hold it) in the band, over all rows."""
    total = docs.count()
    holders = (
        docs.select(explode(_extract_term_hashes(sanitize_text())).alias("term"))
        .groupBy("term")
        .count()
    )
    return materialize(
        holders.where(log(total / col("count")).between(min_idf, max_idf)).select(
            "term"
        )
    )


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    scheme: FingerprintConfig = FingerprintConfig(),
    text: str = "text",
    into: str = "fingerprint",
) -> DataFrame:
    """Add or replace the column `into`: the signatures of the whole `text`, joined by full stops.

    Equal texts have equal fingerprints, and a null text has that of an empty one. Rows are signed one by one, so
    repeated rows stay, and other columns pass through.
    """
    every, kept, drawn = (unique_name(name) for name in ("every", "kept", "drawn"))
    # A one-row generator keeps this step apart from the next. Merged, they would copy the lexicon into every row.
    rows = docs.withColumn(
        every, explode(array(_extract_term_hashes(sanitize_text(text))))
    )
    rows = _with_lexicon_terms(rows, lexicon, every, kept)
    enough = F.size(kept) >= scheme.min_terms
    rows = rows.withColumn(
        kept, sort_array(when(enough, col(kept)).otherwise(col(every)))
    )

    # Each dilution reads its own bits of a term's hash, and so draws its subsets independently of the others.
    signatures = [F.hex(xxhash64(kept))]
    levels = {}
    used = 1
    for dilution in scheme.dilutions:
        name, subset = f"{drawn}-{dilution}", f"pmod(term DIV {used}, {dilution})"
        levels[name] = expr(f"filter(`{kept}`, term -> {subset} < {scheme.subsets})")
        members = [
            f"filter(`{name}`, term -> {subset} = {number})"
            for number in range(scheme.subsets)
        ]
        signatures.append(
            transform(expr(f"array({', '.join(members)})"), _compute_signature)
        )
        used *= dilution
    return (
        rows.withColumns(levels)
        .withColumn(into, concat_ws(".", *signatures))
        .drop(every, kept, *levels)
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """From 0 to 1: the share of equal signatures among those that are not blank in both fingerprints."""
    equal = zip_with(
        split(one, r"\."),
        split(other, r"\."),
        lambda a, b: when((a != _EMPTY_SIGNATURE) | (b != _EMPTY_SIGNATURE), a == b),
    )
    return F.size(F.filter(equal, lambda same: same)) / F.size(array_compact(equal))


def _compute_signature(terms: Column) -> Column:
    return when(
        F.size(terms) > 0, F.hex(shiftrightunsigned(xxhash64(terms), 32))
    ).otherwise(_EMPTY_SIGNATURE)


def _extract_term_hashes(text: Column) -> Column:
    words = regexp_extract_all(lower(text), lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _with_lexicon_terms(
    rows: DataFrame, lexicon: DataFrame, every: str, kept: str
) -> DataFrame:
    """Add the column `kept`: those of the terms in `every` that the lexicon has."""
    size = lexicon.count()
    if size <= BROADCAST_TERMS:
        # The lexicon becomes a hash table in a single value, so texts are neither exploded nor shuffled.
        slots = size // 2 + 1
        filled = lexicon.groupBy(pmod("term", slots).alias("id")).agg(
            collect_list("term").alias("terms")
        )
        in_order = sort_array(collect_list(struct("id", "terms"))).getField("terms")
        table = materialize(
            rows.sparkSession.range(slots)
            .join(filled, "id", "left")
            .agg(in_order.alias("table"))
        )
        lookup = f"filter(`{every}`, term -> array_contains(`{kept}`[int(pmod(term, {slots}))], term))"
        return rows.withColumn(kept, table.scalar()).withColumn(kept, expr(lookup))

    key = unique_name("key")
    rows = rows.withColumn(key, struct(xxhash64(every), F.hash(every)))
    uses = rows.select(key, every).distinct().select(key, explode(every).alias("term"))
    found = materialize(
        uses.join(lexicon, "term").groupBy(key).agg(collect_list("term").alias(kept))
    )
    return rows.join(found, key, "left").drop(key)
