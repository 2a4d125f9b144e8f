"""Queries that run each text operator over a full snapshot table, summarizing large outputs as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, length, lower, lpad, sha2, size

from samplelake.llm import bpe
from samplelake.llm.corpus import total_span_length, utf8_bytes
from samplelake.llm.decontamination import benchmark_overlap
from samplelake.llm.language import identify_languages, train_language_model
from samplelake.llm.pages import extract_main_text
from samplelake.llm.passages import remove_repeated_passages
from samplelake.llm.quality import clean_lines
from samplelake.llm.simhash import near_duplicate_groups
from samplelake.llm.suffixes import remove_repeated_bytes
from samplelake.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
    score_toxicity,
)
from samplelake.sources.snapshot import read_table

# Predicates selecting the documents that are held out of each model's training set for evaluation.
LANGUAGE_HOLDOUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
TOXICITY_HOLDOUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def document_languages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    documents = _read_documents(spark, snapshot, "lang").withColumn(
        "held_out", expr(LANGUAGE_HOLDOUT)
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return per-document statistics for exact substring deduplication with a 100-byte minimum match."""
    return remove_repeated_bytes(
        _read_documents(spark, snapshot), min_bytes=100
    ).select(
        "doc_id",
        length(utf8_bytes()).cast("long").alias("n_bytes"),
        total_span_length(col("removed_spans")).alias("n_removed"),
        _size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    return benchmark_overlap(
        _read_documents(spark, snapshot), read_table(spark, snapshot, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        total_span_length(col("hit_spans")).alias("n_hit"),
        _size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_spans") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Remove near-duplicates of earlier passages from each document, and count the removed bytes and spans."""
    return remove_repeated_passages(_read_documents(spark, snapshot)).select(
        "doc_id",
        total_span_length(col("removed_spans")).alias("n_removed"),
        _size("removed_spans").alias("n_spans"),
        (size("removed_spans") > 0).alias("has_repeats"),
        "text",
    )


def toxicity_model(spark: SparkSession, snapshot: str) -> ToxicityModel:
    """Train a toxicity model on two thirds of a snapshot's labelled documents."""
    labels = read_table(spark, snapshot, "labels").filter(f"NOT {TOXICITY_HOLDOUT}")
    return train_toxicity_model(_read_documents(spark, snapshot), labels)


def toxicity_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    return score_toxicity(
        _read_documents(spark, snapshot), toxicity_model(spark, snapshot)
    ).select(
        "doc_id",
        expr(TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_round_trip(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    return bpe.round_trip(
        _read_documents(spark, snapshot), bpe.load_vocabulary()
    ).select(
        "doc_id",
        _size("token_ids").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, snapshot), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def page_texts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Extract each page's main text, and count the lines removed by page diffing and by markup rules."""
    extracted = extract_main_text(
        read_table(spark, snapshot, "pages").select("page_id", "url", "html")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_shared_lines", "n_marked_lines"
    )


def quality_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after low-quality lines are removed."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return clean_lines(_read_documents(spark, snapshot)).select(
        "doc_id", *metrics, "base_failed", "kept", "lost_share"
    )


def _read_documents(
    spark: SparkSession, snapshot: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, snapshot, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _size(column: str) -> Column:
    return size(column).cast("long")
