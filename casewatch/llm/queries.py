"""Queries that run the operators with production parameters on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from casewatch.llm import (
    bpe,
    exact_duplicates,
    language,
    lm_scoring,
    main_text,
    mixing,
    near_duplicates,
    token_files,
    toxicity,
)
from casewatch.llm.corpus import in_fold, read_table, get_tokenizer_path
from casewatch.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

TRAINING_MIX = mixing.MixConfig(
    mixing.cyclic_weights(3, 1, 2), volume=1.5, max_epochs=2
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of every document."""
    return near_duplicates.find_near_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page, using a text model trained on all documents."""
    model = language.fit_text_model(read_table(spark, data_dir, "documents"))
    return language.identify_languages(read_table(spark, data_dir, "pages"), model)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one retained from its exact-duplicate group."""
    groups = exact_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumnRenamed("digest", "text_sha256")


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of every document's token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), packed=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mixing.Mixture(
        read_table(spark, data_dir, "documents"), TRAINING_MIX
    ).usage()


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's log10 probability under a language model trained with one seventh held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    model = lm_scoring.fit_language_model(docs.where("NOT held_out"))
    scored = lm_scoring.score_texts(docs, model).withColumn(
        "train_tokens", lit(model.total).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's position and checksum."""
    corpus_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(
        docs, corpus_dir, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    written = token_files.read_tokens(spark, corpus_dir, packed=True)
    return written.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
