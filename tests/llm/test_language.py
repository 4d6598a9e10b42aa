import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse.llm import queries
from meterhouse.llm.language import LanguageFilters, identify_language, train_filters
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    table,
    add_conflicting_columns,
)
from tests.support import to_multiset

LABELLED_SCHEMA = "lang string, text string"

# Ten synthetic languages, enough to require two filter planes.
ALPHABETS = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "äöü", "абв", "日本語"]


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(1)
    rows = [
        (alphabet, generate_random_text(rng, 300, alphabet))
        for alphabet in [*ALPHABETS, "def"] * 3
    ]
    return train_filters(
        table(
            spark, [*rows, (None, "xyz"), ("abc", None), ("ghi", "")], LABELLED_SCHEMA
        )
    )


def test_identifies_each_language_case_insensitively(spark, rng, filters):
    texts = [generate_random_text(rng, 5, alphabet).upper() for alphabet in ALPHABETS]
    predictions = collect_by_doc_id(
        identify_language(create_documents_df(spark, texts), filters),
        "lang_pred",
        "score",
    )
    assert [predictions[i] for i in range(10)] == [
        (language, pytest.approx(1)) for language in ALPHABETS
    ]


def test_scores_long_text_without_truncation(spark, rng, filters):
    text = f"{generate_random_text(rng, 50_000, 'abc')} {generate_random_text(rng, 75_000, 'абв')}"
    row = identify_language(create_documents_df(spark, [text]), filters).first()
    assert (row.lang_pred, row.score) == ("абв", pytest.approx(0.6, abs=0.01))


def test_handles_edge_cases_ties_and_conflicting_columns(spark, filters):
    docs = create_documents_df(
        spark, [None, "", "12 ?! 😀", "z"], (3, "z"), (None, "abca")
    )
    result = identify_language(add_conflicting_columns(docs, "score lang"), filters)
    assert to_multiset(
        result.withColumn("score", F.round("score")), "lang", "lang_pred", "score"
    ) == {
        ("mine", "und", 0): 3,
        ("mine", "def", 0): 2,
        ("mine", "abc", 1): 1,
    }


def test_saturated_filter_false_positives_do_not_change_prediction(spark, rng, filters):
    noise = np.random.default_rng(0).random(filters.planes.shape[1]) < 0.9
    planes = filters.planes.copy()
    planes[0] |= noise
    text = f"{generate_random_text(rng, 200, 'абв')} {generate_random_text(rng, 300, 'αβγδεζηθικλμ')}"
    row = identify_language(
        create_documents_df(spark, [text]), LanguageFilters(filters.languages, planes)
    ).first()
    assert row.lang_pred == "абв"


def test_empty_tables(spark, filters):
    empty_filters = train_filters(table(spark, [], LABELLED_SCHEMA))
    assert collect_by_doc_id(
        identify_language(create_documents_df(spark, ["abc"]), empty_filters),
        "lang_pred",
    ) == {0: "und"}
    assert identify_language(create_documents_df(spark, []), filters).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = collect_by_doc_id(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "lang"
    )
    rows = queries.language_id(spark, medium_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
