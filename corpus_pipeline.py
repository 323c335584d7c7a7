"""Pipeline that turns raw documents into a mixed and tokenized training set.

Each stage takes the Spark session, the previous stage's output, and the folder of the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from casewatch.llm.bpe import round_trip
from casewatch.llm.corpus import read_table, get_tokenizer_path
from casewatch.llm.exact_duplicates import drop_exact_duplicates
from casewatch.llm.mixing import Mixture
from casewatch.llm.near_duplicates import drop_near_duplicates
from casewatch.llm.queries import TRAINING_MIX, WORD_TOKENIZER
from casewatch.llm.toxicity import drop_toxic, fit_toxicity
from casewatch.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled documents in `sf_dir`. All other rows are
    unchanged, including duplicates and rows with null or empty text."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the highest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix, containing the selected words. Null counts as
    a separate source, and texts without words are never sampled."""
    return (
        Mixture(docs, TRAINING_MIX)
        .documents()
        .withColumn("n_chars", length("text").cast("long"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a SHA-256 digest of the decoded text. Null or empty text yields no tokens."""
    tokens = round_trip(docs, get_tokenizer_path(WORD_TOKENIZER)).withColumn(
        "decoded_sha256", sha2("decoded", 256)
    )
    return tokens.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "decoded_sha256"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as shared Parquet files."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
