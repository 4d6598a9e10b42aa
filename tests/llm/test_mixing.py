import math
from collections import Counter

import pytest

from meterhouse.llm import queries
from meterhouse.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import to_multiset, rows, settings

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "case when id < 8000 then 'web' when id < 9999 then 'books' else 'rare' end as source"
    return spark.range(10_000).selectExpr(
        "id as doc_id", "'same text' as text", source_expr
    )


def test_sample_counts_are_poisson_and_match_target_weights(docs):
    rates = compute_sampling_rates(
        docs, {"web": 2, "books": 2, "rare": 1, "absent": 9}, epochs=2
    )
    samples = rows(mix_sources(docs, rates), "source", "doc_id", "copy_no")
    expected = {"web": 8000, "books": 8000, "rare": 4000}
    assert Counter(source for source, *_ in samples) == pytest.approx(
        expected, rel=0.05
    )
    counts = Counter(doc_id for _, doc_id, _ in samples)
    assert {row[1:] for row in samples} == {
        (i, k + 1) for i, n in counts.items() for k in range(n)
    }
    for k, n in Counter(counts[i] for i in range(8000)).items():
        assert n / 8000 == pytest.approx(math.exp(-1) / math.factorial(k), abs=0.015)


def test_shuffle_order_is_global_and_depends_only_on_seed(spark, docs):
    rates = compute_sampling_rates(docs)
    samples = rows(mix_sources(docs, rates), "shuffle_key", "doc_id")
    assert samples == sorted(samples) and sum(
        i >= 8000 for _, i in samples[:300]
    ) in range(60, 140)
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert (
            rows(mix_sources(docs.repartition(7), rates), "shuffle_key", "doc_id")
            == samples
        )
    assert rows(mix_sources(docs, rates, seed=1), "shuffle_key", "doc_id") != samples


def test_handles_edge_cases_and_conflicting_columns(spark):
    input_rows = [
        (None, None, None),
        (1, "", None),
        (1, "", None),
        (2, "x" * 10**6, "unlisted"),
    ]
    docs = add_conflicting_columns(
        table(spark, input_rows, DOCUMENTS_SCHEMA), "row rate cdf copy_no"
    )
    result = mix_sources(docs, compute_sampling_rates(docs, {None: 1}, epochs=1e-4))
    assert result.columns == [*docs.columns[:-1], "copy_no", "shuffle_key"]
    counts = to_multiset(result, "doc_id", "rate")
    assert counts.keys() == {(None, "mine"), (1, "mine")} and counts[1, "mine"] % 2 == 0


def test_empty_inputs_return_no_rows_and_negative_weights_raise(docs):
    assert (
        mix_sources(docs.limit(0), compute_sampling_rates(docs.limit(0))).count() == 0
    )
    assert mix_sources(docs, compute_sampling_rates(docs, {})).count() == 0
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"web": -1})


def test_query_samples_about_one_epoch(spark, medium_dir):
    n_docs = spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    assert queries.source_mix(spark, medium_dir).count() == pytest.approx(
        n_docs, rel=0.15
    )
