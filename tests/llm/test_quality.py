import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, product

from meterhouse.llm import queries
from meterhouse.llm.distributions import build_binomial_cdf
from meterhouse.llm.quality import (
    RiskLimit,
    Rule,
    assess_quality,
    calibrate_cutoffs,
    drop_rejected,
    measure,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def counted_plainly(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark, rng):
    texts = [
        "".join(rng.choices("ab#é😀  \n\r\t\v\x85", k=rng.randint(0, 300)))
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a", "ab c d a bc d"]
    texts += [generate_random_text(rng, 60_000, "ab"), "x " * 9999]
    actual = collect_by_doc_id(
        measure(create_documents_df(spark, texts).withColumn("lang", lit("x"))),
        *COUNT_COLUMNS,
    )
    assert actual == dict(enumerate(map(counted_plainly, texts)))


def test_character_classes_are_counted_separately(spark):
    docs = create_documents_df(
        spark, ["".join(map(chr, range(0x700))), "A1#Z9 É٣", None]
    )
    metrics_df = measure(docs.withColumn("lang", lit("x")))
    actual = collect_by_doc_id(metrics_df, "n_symbols", "n_capitals", "n_digits")
    assert actual == {0: (8, 26, 10), 1: (1, 2, 2), 2: (0, 0, 0)}


def test_binomial_cdf_matches_exact_formula(spark):
    trials = table(spark, [(1,), (90,), (900,)], "n long")
    for n, k, cdf in build_binomial_cdf(trials, ["n"], col("n"), 0.05).collect():
        expected = sum(
            math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)
        )
        assert cdf == pytest.approx(expected, rel=1e-9)


def test_false_rejections_stay_within_the_limit_in_every_stratum(spark):
    # Metrics are independent of labels and rejection cost is 0, so only the risk limit constrains the cutoffs.
    metrics_df = spark.range(20_000).selectExpr(
        "id as doc_id",
        "id % 20 as stratum",
        "rand(1) as a",
        "rand(2) as b",
        "false as base_failed",
    )
    labels = metrics_df.selectExpr("doc_id", "int(doc_id div 20 % 2) as quality")
    rules = [Rule("a", "a", "1"), Rule("b", "b", "1")]
    cutoffs = calibrate_cutoffs(
        metrics_df, labels, RiskLimit(0.1, 0.99, rejection_cost=0), rules
    )
    retention_rates = [
        row[1] for row in cutoffs.groupBy("stratum").agg(product("cutoff")).collect()
    ]
    assert len(retention_rates) == 20 and all(
        0.9 <= rate < 0.99 for rate in retention_rates
    )


@pytest.mark.parametrize("pool_small", [True, False])
def test_stratum_cutoffs_require_sufficient_labels(spark, rng, pool_small):
    good_samples = [
        (lang, 1) for lang, n in (("en", 120), ("fr", 60), (None, 60)) for _ in range(n)
    ]
    samples = good_samples + [(lang, 0) for lang in ("en", "fr", None, "unlabelled")]
    rows = [
        (i, generate_random_text(rng, 60, "abcd" if is_good else "abc#"), lang)
        for i, (lang, is_good) in enumerate(samples)
    ]
    edge_cases = [rows[0], (None, *rows[1][1:]), (2, None, "en"), (900, "", None)]
    docs = table(spark, rows + edge_cases, "doc_id long, text string, lang string")
    docs = add_conflicting_columns(docs, "kept stratum words text_hash")
    labels = [(i, is_good) for i, (_, is_good) in enumerate(samples[:-1])] + [
        (0, 0),
        (1, None),
        (None, 0),
    ]
    assessed_df = assess_quality(
        docs,
        table(spark, labels, LABELS_SCHEMA),
        limit=RiskLimit(pool_small=pool_small),
    )
    expected = rows[:240] + edge_cases[:2] + rows[-1 if pool_small else -3 :]
    assert to_multiset(drop_rejected(docs, assessed_df)) == Counter(
        row + ("mine",) * 4 for row in expected
    )


def test_empty_tables(spark, rng):
    docs = create_documents_df(
        spark, [generate_random_text(rng, 50), generate_random_text(rng, 49)]
    ).withColumn("lang", lit("en"))
    assert collect_by_doc_id(
        assess_quality(docs, table(spark, [], LABELS_SCHEMA)), "kept"
    ) == {0: True, 1: False}
    assert (
        assess_quality(docs.limit(0), table(spark, [(0, 1)], LABELS_SCHEMA)).count()
        == 0
    )


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, medium_dir):
    texts = collect_by_doc_id(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "text"
    )
    labels = collect_by_doc_id(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "quality"
    )
    result = queries.quality_rules(spark, medium_dir)
    assert collect_by_doc_id(result, *COUNT_COLUMNS) == {
        i: counted_plainly(text) for i, text in texts.items()
    }
    predictions = collect_by_doc_id(result.filter("not base_failed"), "kept")
    confusion_matrix = Counter(
        (labels[i], predictions[i]) for i in labels.keys() & predictions.keys()
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
