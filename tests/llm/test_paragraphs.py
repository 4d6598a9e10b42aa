import numpy as np
import pytest

from meterhouse.llm import queries
from meterhouse.llm.paragraphs import (
    Banding,
    find_paragraph_clusters,
    remove_repeated_paragraphs,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
)


def test_paragraph_clusters_match_brute_force(spark, rng):
    originals = [generate_random_text(rng, rng.randint(60, 150)) for _ in range(25)]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, 4))
        for line in originals
        for _ in range(6)
    ]
    rng.shuffle(lines)
    labels = corpus.brute_force_components(list(map(corpus.shingle_set, lines)))
    clusters = find_paragraph_clusters(
        create_documents_df(spark, [f"Title\n{line}\nEnd" for line in lines])
    )
    actual = {
        row.doc_id: row.first.doc_id
        for row in clusters.collect()
        if (row.start, row.end) == (6, 6 + len(lines[row.doc_id]))
    }
    assert actual == {
        i: label for i, label in enumerate(labels) if labels.count(label) > 1
    }


def test_removes_later_duplicates_and_preserves_clean_text(spark, rng):
    paragraph = generate_random_text(rng, 80)
    footer = "\nAll rights reserved by the makers of this site."
    passages = [
        f"{generate_random_text(rng, 20)}\n{generate_random_text(rng, 30)}"
        for _ in range(20)
    ]
    embedded_passages = [
        f"{generate_random_text(rng, 40)} {passage} {generate_random_text(rng, 40)}"
        for passage in passages * 2
    ]
    clean_texts = [
        generate_random_text(rng, n) + footer for n in (30, 200, 30_000)
    ] + EDGE_CASE_TEXTS * 2
    repeated_line = generate_random_text(rng, 30)
    texts = [
        *embedded_passages,
        paragraph,
        f"Før\n{apply_random_edits(rng, paragraph, 1)}\né",
        f"{repeated_line}\n{repeated_line}",
        *clean_texts,
    ]
    docs = create_documents_df(spark, texts, (40, paragraph), (None, paragraph))
    result = remove_repeated_paragraphs(
        corpus.add_conflicting_columns(docs, "part removed first")
    )
    actual = collect_by_doc_id(result, "text", "n_repeated", "n_removed_bytes")

    for i in range(20):
        assert actual[i][0] == texts[i] and actual[i][1] > 0
        prefix, _, suffix = texts[20 + i].partition(passages[i])
        deduplicated = actual[20 + i][0]
        assert (
            deduplicated.startswith(prefix)
            and deduplicated.endswith(suffix)
            and len(deduplicated.split()) <= 130 - 26
        )
    assert [actual[i][0] for i in (40, 41, 42)] == [
        paragraph,
        "Før\n\né",
        f"{repeated_line}\n",
    ]
    assert [actual[43 + i] for i in range(len(clean_texts))] == [
        (text, 0, 0) for text in clean_texts
    ]
    assert actual[None] == (paragraph, 0, 0)


def test_removes_entire_duplicate_passage_despite_earlier_partial_match(spark, rng):
    passages = [
        generate_random_text(rng, n, "abcdéfgh").split()
        for n in (50, 51, 60, 75, 200) * 4
    ]
    partial_copies = [
        " ".join(
            [generate_random_text(rng, 30), *words[5:-5], generate_random_text(rng, 30)]
        )
        for words in passages[:10]
    ]
    wrapped = [
        "\n".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9))
        for words in passages
    ]
    texts, expected = [*partial_copies, *wrapped], {
        i: (text, 0) for i, text in enumerate(partial_copies)
    }
    expected |= {len(partial_copies) + i: (wrapped[i], 0) for i in range(10, 20)}
    for passage in wrapped:
        for prefix, suffix in ("", ""), (
            f"{generate_random_text(rng, 40)} ",
            f" {generate_random_text(rng, 40)}",
        ):
            expected[len(texts)] = (prefix + suffix, len(passage.encode()))
            texts.append(prefix + passage + suffix)
    repeated_passage = generate_random_text(rng, 60)
    expected[len(texts)] = (f"1 {repeated_passage} 2  3", len(repeated_passage))
    result = remove_repeated_paragraphs(
        create_documents_df(
            spark, [*texts, f"1 {repeated_passage} 2 {repeated_passage.upper()} 3"]
        )
    )
    actual = collect_by_doc_id(result, "text", "n_removed_bytes")
    assert {i: actual[i] for i in expected} == expected


def test_query_deduplicates_repeated_long_texts(spark, small_dir):
    texts = collect_by_doc_id(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "text"
    )
    actual = collect_by_doc_id(
        queries.paragraph_dedup(spark, small_dir), "text", "n_removed_bytes"
    )
    seen = set()
    for doc_id, text in sorted(texts.items()):
        deduplicated, n_removed_bytes = actual[doc_id]
        assert len(deduplicated.encode()) + n_removed_bytes == len(text.encode())
        assert n_removed_bytes or text not in seen or len(text.split()) < 50
        seen.add(text)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("similarity", [0.05, 0.5, 0.75, 0.9, 1.0])
def test_tuned_banding_meets_target_recall(similarity):
    assert Banding.tuned(similarity, 0.995).recall(similarity) >= 0.995


def test_lsh_collision_rate_at_threshold_matches_predicted_recall():
    banding = Banding.tuned(0.75, 0.995)
    n_pairs = 20_000
    unions = np.random.default_rng(1).integers(
        2**64, size=(n_pairs, 40), dtype=np.uint64
    )
    offsets = np.arange(n_pairs + 1) * 35
    left_keys, right_keys = (
        banding.keys(shingles.ravel(), offsets)
        for shingles in (unions[:, :35], unions[:, 5:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() == pytest.approx(
        banding.recall(0.75), abs=0.002
    )
