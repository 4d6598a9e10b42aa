from collections import Counter

import pytest

import corpus_pipeline
from meterhouse.llm import frames
from meterhouse.sources.storage import materialize
from tests.llm.corpus import (
    collect_by_doc_id,
    apply_random_edits,
    generate_random_text,
    table,
    add_conflicting_columns,
)
from tests.support import to_multiset, settings

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = "which of these ten made up words ends the question"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    table(spark, [], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    benchmark_df = table(spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def assert_each_stage_takes_effect(spark, folder, rng):
    """Assert that each filter stage drops the expected rows; return the input and output DataFrames."""
    original = generate_random_text(rng, 200)
    prefix = generate_random_text(rng, 60)
    suffix = generate_random_text(rng, 60)
    texts = [
        *("too short", None, original, original, apply_random_edits(rng, original, 2)),
        *(
            f"{prefix} {suffix}",
            f"{prefix} !{generate_random_text(rng, 90)}",
            f"{generate_random_text(rng, 90)}! {suffix}",
        ),
        f"{generate_random_text(rng, 60)} {BENCHMARK_QUESTION.upper()}?",
        *(generate_random_text(rng, 80) for _ in range(40)),
    ]
    rows = [
        (i, text, "en", f"s{i % 2}", len(text or "")) for i, text in enumerate(texts)
    ]
    docs = input_df = table(spark, rows, DOCUMENTS_SCHEMA)
    expected_ids, dtypes = set(range(len(texts))), docs.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{0, 1}, {3, 4}, {5}, {8}]
    ):
        docs, expected_ids = (
            materialize(stage(spark, docs, folder), name),
            expected_ids - dropped_ids,
        )
        assert (
            docs.dtypes == dtypes
            and collect_by_doc_id(docs, "text").keys() == expected_ids
        )

    texts[6:8] = texts[6].removeprefix(f"{prefix} "), texts[7].removesuffix(
        f" {suffix}"
    )
    assert collect_by_doc_id(docs, "text", "n_chars") == {
        i: (texts[i], len(texts[i])) for i in expected_ids
    }
    return input_df, docs


def test_each_stage_takes_effect_and_clean_documents_pass(spark, folder, rng):
    input_df, filtered_df = assert_each_stage_takes_effect(spark, folder, rng)
    input_df.write.parquet(f"{folder}/documents.parquet")
    assert to_multiset(corpus_pipeline.run(spark, folder)) == to_multiset(
        STAGES["source_mix"](spark, filtered_df, folder)
    )


def test_stage_results_are_unchanged_with_broadcast_disabled(
    spark, folder, rng, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_each_stage_takes_effect(spark, folder, rng)


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_handles_edge_case_rows_and_conflicting_columns(spark, folder, rng, name):
    long_row = (1, generate_random_text(rng, 40_000), None, None, None)
    null_id_row = (None, generate_random_text(rng, 60), "en", "s", 7)
    blank_rows = [(2, None, None, None, None), (3, "", "en", "s", 0)]
    docs = table(
        spark, [long_row, long_row, null_id_row, *blank_rows], DOCUMENTS_SCHEMA
    )
    docs = add_conflicting_columns(docs, "row removed count")
    expected = {
        "quality_rules": [long_row, long_row, null_id_row],
        "benchmark_decontamination": [long_row, long_row, null_id_row, *blank_rows],
    }.get(name, [long_row, null_id_row, *blank_rows])
    assert to_multiset(STAGES[name](spark, docs, folder)) == Counter(
        row + ("mine",) * 3 for row in expected
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, folder, name):
    assert (
        STAGES[name](spark, table(spark, [], DOCUMENTS_SCHEMA), folder).collect() == []
    )
