"""Predefined corpus queries over a data directory with ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from meterhouse.llm import (
    decontamination,
    jaccard,
    language,
    mixing,
    paragraphs,
    quality,
    repeats,
)
from meterhouse.llm.spans import total_length
from meterhouse.sources.datasets import read_table

_NUM_FOLDS = 5


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth is ``held_out`` from training for evaluation."""
    fold = crc32(col("doc_id").cast("string")) % _NUM_FOLDS
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold == 0
    )
    filters = language.train_filters(documents.filter("not held_out"))
    return language.identify_language(documents, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(documents, mixing.compute_sampling_rates(documents))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and quality result, with cutoffs calibrated per language."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.assess_quality(documents, labels).select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity >= 0.75) into connected components."""
    return jaccard.jaccard_components(read_table(spark, data_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once and summarise the result per document."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping the earliest occurrence of each."""
    return paragraphs.remove_repeated_paragraphs(
        read_table(spark, data_dir, "documents")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that share a ten-word n-gram with each document, and the matching spans."""
    documents, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )
