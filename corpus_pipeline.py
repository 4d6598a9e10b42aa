"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. Every
stage except the last preserves its input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from meterhouse.llm import decontamination, jaccard, mixing, quality, repeats
from meterhouse.sources.datasets import read_table
from meterhouse.sources.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_rejected(
        docs, quality.assess_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate cluster and one row per id.

    Documents with no words or a null id are not clustered and are retained.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and update ``n_chars``.

    Documents left with no words after removal are dropped. Documents with nothing to remove,
    including those with null or empty text, pass through unchanged.
    """
    deduped_df = repeats.remove_repeats(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = size("removed") == 0
    updated_columns = {
        "text": col("text"),
        "n_chars": when(is_unchanged, col("row.n_chars")).otherwise(length("text")),
    }
    return deduped_df.filter(is_unchanged | col("text").rlike(r"\S")).select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts never match."""
    findings_df = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, findings_df)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample a shuffled epoch, weighting each source (including null) by ``sqrt(size)``."""
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(docs))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Intermediate results are materialized to shared storage. The final result is returned
    directly, because reading it back would lose its row order.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from a shell or a scheduler."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("meterhouse corpus").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
