import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from meterhouse.llm import queries
from meterhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
)
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))
    )


def brute_force_contamination(texts, items):
    ngram_index = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for i in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(words[i : i + 10], set()).add(item_id)
    for words in map(words_of, texts):
        windows = [
            (i, n)
            for n in set(map(len, ngram_index))
            for i in range(len(words) - n + 1)
        ]
        windows = [(i, n) for i, n in windows if words[i : i + n] in ngram_index]
        item_ids = {
            str(x)
            for i, n in windows
            for x in ngram_index[words[i : i + n]]
            if x is not None
        }
        yield len(words), len({j for i, n in windows for j in range(i, i + n)}), sorted(
            item_ids
        )


@pytest.mark.parametrize("bytes_per_automaton", [2**19, 150])
def test_find_contamination_matches_brute_force(spark, rng, bytes_per_automaton):
    question = generate_random_text(rng, 25).split()
    answer = generate_random_text(rng, 12)
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:17])),
        (9, answer),
        (3, " ".join(question[8:10])),
        (4, "Ça va?"),
        (None, "no id"),
        (5, None),
        (6, "?!"),
    ]
    texts = [
        f"{generate_random_text(rng, 30_000)} {', '.join(question).upper()} {answer}",
        " ".join(question[12:21]),
        "x" + " ".join(question[12:22]),
        "\n".join(question[12:22] * 2),
        "Ça va, ça va... NO-ID",
        *EDGE_CASE_TEXTS,
    ]
    docs = corpus.add_conflicting_columns(
        create_documents_df(spark, texts), "words spans n_hit text_hash"
    )
    result = find_contamination(
        docs, corpus.table(spark, items, ITEMS_SCHEMA), 10, bytes_per_automaton
    )
    expected = dict(enumerate(brute_force_contamination(texts, items)))
    assert collect_by_doc_id(result, "n_words", "n_hit", "item_ids") == expected


def test_spans_are_offsets_into_original_text(spark):
    text = "😀 é; What  IS\nthe résumé? So: what is the résumé"
    items = corpus.table(spark, [(1, "what is the résumé")], ITEMS_SCHEMA)
    spans = find_contamination(create_documents_df(spark, [text]), items).first().spans
    assert [text[start:end] for start, end in spans] == [
        "What  IS\nthe résumé",
        "what is the résumé",
    ]


@pytest.mark.parametrize("bytes_per_automaton", [2**19, 1])
def test_duplicates_with_null_ids_get_matches_from_all_blocks(
    spark, bytes_per_automaton
):
    docs = create_documents_df(
        spark, [], *[(None, "a b c")] * 500, (None, "c"), (None, None)
    )
    items = corpus.table(spark, [(1, "a b"), (2, "b"), (3, "c")], ITEMS_SCHEMA)
    result = find_contamination(docs, items, bytes_per_automaton=bytes_per_automaton)
    counts = to_multiset(result.selectExpr("n_hit", "array_join(item_ids, '')"))
    assert counts == {(3, "123"): 500, (1, "3"): 1, (0, ""): 1}


def test_single_automaton_avoids_shuffle(spark, capsys):
    docs = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    find_contamination(docs, corpus.table(spark, [(1, "leak")], ITEMS_SCHEMA)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_duplicate_rows_and_null_ids_are_evaluated_independently(spark):
    clean_rows = [(0, "fine"), (1, "fine"), (1, "fine"), (None, None)]
    docs = create_documents_df(spark, ["leak"], (None, "leak"), *clean_rows)
    findings = find_contamination(
        docs, corpus.table(spark, [(1, "leak")], ITEMS_SCHEMA)
    )
    assert findings.count() == 6
    assert to_multiset(drop_contaminated(docs, findings)) == Counter(clean_rows)


def test_empty_tables(spark):
    empty_items = corpus.table(spark, [], ITEMS_SCHEMA)
    assert collect_by_doc_id(
        find_contamination(create_documents_df(spark, ["a b"]), empty_items),
        "contaminated",
    ) == {0: False}
    assert find_contamination(create_documents_df(spark, []), empty_items).count() == 0


def test_query_matches_brute_force(spark, medium_dir):
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    items = spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, item_ids in brute_force_contamination(texts, items)
    ]
    result = queries.benchmark_decontamination(spark, medium_dir)
    assert collect_by_doc_id(result, *result.columns[1:6]) == dict(enumerate(expected))
