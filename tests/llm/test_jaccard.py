import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm import components, queries, tiles
from meterhouse.llm.frames import Workspace
from meterhouse.llm.jaccard import jaccard_components
from meterhouse.llm.shingles import TokenizedTexts
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
    shingle_set,
)


def compute_expected_clusters(texts, threshold_pct=75):
    shingle_sets = list(map(shingle_set, texts))
    return dict(
        enumerate(
            zip(
                map(len, shingle_sets),
                corpus.brute_force_components(shingle_sets, threshold_pct),
            )
        )
    )


def generate_near_duplicates(rng):
    """Generate near-duplicates above and below the threshold, a transitive chain and shared boilerplate."""
    texts = []
    for n_words, n_copies, max_edits in (
        (60, 50, 2),
        (132, 40, 4),
        (700, 6, 20),
        (20_000, 3, 400),
    ):
        original = generate_random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(max_edits // 2, max_edits))
            for _ in range(n_copies)
        ]
    chain_words = generate_random_text(rng, 400).split()
    boilerplate = generate_random_text(rng, 50)
    texts += [" ".join(chain_words[i : i + 60]) for i in range(0, 340, 6)]
    texts += [
        f"{boilerplate} {generate_random_text(rng, rng.randint(3, 30))}"
        for _ in range(60)
    ]
    return texts + [texts[0].upper(), texts[0].replace(" ", "\n ")] * 10


def test_components_match_brute_force_on_near_duplicates_and_edge_cases(spark, rng):
    eight_words = generate_random_text(rng, 8)
    threshold_pair = [eight_words, eight_words.rpartition(" ")[0]]
    texts = generate_near_duplicates(rng) + EDGE_CASE_TEXTS * 2 + threshold_pair
    rng.shuffle(texts)
    docs = create_documents_df(spark, texts, (0, texts[0]), (1, None), (None, texts[2]))
    result = jaccard_components(
        corpus.add_conflicting_columns(docs, "part size group item component_id")
    )
    assert collect_by_doc_id(
        result, "n_shingles", "component_id"
    ) == compute_expected_clusters(texts)


def test_split_tiles_and_small_quotas_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_PASSAGES_PER_CELL", 8)
    monkeypatch.setattr(tiles, "_FIRST_QUOTA", 1)
    texts = generate_near_duplicates(random.Random(3))
    result = jaccard_components(create_documents_df(spark, texts), similarity=0.7)
    assert collect_by_doc_id(
        result, "n_shingles", "component_id"
    ) == compute_expected_clusters(texts, 70)


def test_query_matches_brute_force(spark, medium_dir):
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    result = queries.jaccard_join(spark, medium_dir)
    assert collect_by_doc_id(
        result, "n_shingles", "component_id"
    ) == compute_expected_clusters(texts)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_documents_df(spark, [])).count() == 0


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_components(create_documents_df(spark, []), similarity=0)


def test_shuffled_path_graph_merges_into_one_component(spark, rng):
    nodes = rng.sample(range(40), 40)
    edges = corpus.table(spark, zip(nodes, nodes[1:]), "node long, root long")
    with Workspace(spark) as workspace:
        forest = components.union_components(workspace, edges.limit(0), edges).collect()
    assert sorted(forest) == [(node, 0) for node in range(1, 40)]


@given(st.lists(st.none() | st.text("aB \n\0é", max_size=60), max_size=6))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    shingles, offsets = tokenized.sets_of(tokenized.whole_texts())
    hashed = [set(shingles[start:end]) for start, end in zip(offsets, offsets[1:])]
    unhashed = [
        text_shingles for text_shingles in map(shingle_set, texts) if text_shingles
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]
