import hashlib
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm import queries
from meterhouse.llm.repeats import (
    SEGMENTS_PER_ANCHOR,
    remove_repeats,
    find_repeat_groups,
)
from meterhouse.llm.suffix_array import lcp_intervals, find_maximal_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
    add_conflicting_columns,
)


def brute_force_remove_repeats(texts, min_length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_docs = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(doc[i : i + min_length])
        for doc in encoded_docs
        for i in range(len(doc) - min_length + 1)
    )
    for doc in encoded_docs:
        removal_mask = bytearray(len(doc))
        for i in range(len(doc) - min_length + 1):
            if counts[hash(doc[i : i + min_length])] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(doc)), removal_mask.__getitem__)
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            byte for byte, is_removed in zip(doc, removal_mask) if not is_removed
        )


def brute_force_repeat_groups(texts, min_length):
    """Return the occurrences of each repeated window, extended to their maximal common span."""
    encoded_docs = [text.encode() for text in texts]
    windows = defaultdict(list)
    groups = set()
    for i, doc in enumerate(encoded_docs):
        for offset in range(len(doc) - min_length + 1):
            windows[doc[offset : offset + min_length]].append((i, offset))

    def all_bytes_match(occurrences, shift):
        in_bounds = all(
            0 <= offset + shift < len(encoded_docs[i]) for i, offset in occurrences
        )
        return (
            in_bounds
            and len({encoded_docs[i][offset + shift] for i, offset in occurrences}) == 1
        )

    for occurrences in windows.values():
        if len(occurrences) > 1:
            start, end = 0, min_length
            while all_bytes_match(occurrences, start - 1):
                start -= 1
            while all_bytes_match(occurrences, end):
                end += 1
            groups.add(
                tuple((i, offset + start, offset + end) for i, offset in occurrences)
            )
    return sorted(map(list, groups))


def generate_repetitive_texts(rng):
    passage = generate_random_text(rng, 70)
    min_length_text = "x" + generate_random_text(rng, 60)[:198] + "x"
    base_text = generate_random_text(rng, 200)
    return [
        *(
            f"{generate_random_text(rng, rng.randint(0, 60))} {passage} {generate_random_text(rng, 40)}"
            for _ in range(12)
        ),
        *(apply_random_edits(rng, base_text, 4) for _ in range(12)),
        *(f"{i}{min_length_text}{i}" for i in range(2)),
        *(f"{i}{min_length_text[::-1][1:]}{i}" for i in range(2)),
        min_length_text[:100],
        min_length_text[100:],
        "a" * 200,
        "b" * 201,
        "abc " * 300,
        f"é{'日本語' * 10}{passage[:130]}ä",
        f"ĩ{'日本語' * 10}{passage[:130]}ö",
        *EDGE_CASE_TEXTS * 2,
    ]


@pytest.mark.parametrize("segments_per_anchor", [10_000, 2])
def test_remove_repeats_matches_brute_force(spark, rng, segments_per_anchor):
    texts = generate_repetitive_texts(rng)
    docs = create_documents_df(
        spark, texts, (30, texts[30]), (0, None), (None, texts[0])
    )
    docs = add_conflicting_columns(docs, "removed start anchor n_bytes")
    actual = collect_by_doc_id(
        remove_repeats(docs, 200, segments_per_anchor), "removed", "kept_bytes", "text"
    )
    assert actual.pop(None) == ([], texts[0].encode(), texts[0])
    assert {i: row[:2] for i, row in actual.items()} == dict(
        enumerate(brute_force_remove_repeats(texts, 200))
    )
    assert actual[33][1:] == (b"\xc3\xa4", "")
    assert actual[35][2] is None


def test_short_repeats_in_a_very_long_text(spark, rng):
    texts = ["".join(rng.choices("abcd", k=n)) for n in (540_000, 17, 16, 15, 3000)]
    texts.append(texts[0][523_000:526_000])
    actual = collect_by_doc_id(
        remove_repeats(create_documents_df(spark, texts), 16), "removed", "kept_bytes"
    )
    assert actual == dict(enumerate(brute_force_remove_repeats(texts, 16)))


def test_repeat_group_lists_all_occurrences_of_one_substring(spark, rng):
    texts = generate_repetitive_texts(rng)
    encoded_docs = [(text or "").encode() for text in texts]
    groups = defaultdict(list)
    for repeat_id, *occurrence in find_repeat_groups(
        create_documents_df(spark, texts)
    ).collect():
        groups[repeat_id].append(tuple(occurrence))
    assert [(24, 1, 201), (25, 1, 201)] in map(sorted, groups.values())
    for occurrences in groups.values():
        (substring,) = {encoded_docs[i][start:end] for i, start, end in occurrences}
        expected = [
            (i, offset, offset + len(substring))
            for i, doc in enumerate(encoded_docs)
            if substring in doc
            for offset in range(len(doc))
            if doc.startswith(substring, offset)
        ]
        assert len(substring) >= 200 and sorted(occurrences) == expected


def test_long_repeat_forms_single_maximal_group(spark, rng):
    passage = generate_random_text(rng, 500)
    texts = [f"1{passage}2", f"33{passage}4{passage}", generate_random_text(rng, 500)]
    size = len(passage)
    actual = find_repeat_groups(create_documents_df(spark, texts)).collect()
    assert len({row.repeat_id for row in actual}) == 1
    expected = [(0, 1, size + 1), (1, 2, size + 2), (1, size + 3, 2 * size + 3)]
    assert sorted(row[1:] for row in actual) == expected


@pytest.mark.parametrize("segments_per_anchor", [SEGMENTS_PER_ANCHOR, 2])
def test_repeats_spanning_boilerplate_are_maximal(spark, rng, segments_per_anchor):
    boilerplate = generate_random_text(rng, 120, "abcdéfgh")
    passage = (
        f"{generate_random_text(rng, 50)} {boilerplate} {generate_random_text(rng, 50)}"
    )
    texts = [
        passage,
        f"1{passage}2",
        "abc " * 70,
        *(apply_random_edits(rng, passage, 2) for _ in range(4)),
    ]
    texts += [
        f"{generate_random_text(rng, 30)} {boilerplate} {generate_random_text(rng, 30)}"
        for _ in range(5)
    ]
    groups = defaultdict(list)
    for repeat_id, *occurrence in find_repeat_groups(
        create_documents_df(spark, texts), 200, segments_per_anchor
    ).collect():
        groups[repeat_id].append(tuple(occurrence))
    assert sorted(map(sorted, groups.values())) == brute_force_repeat_groups(texts, 200)


def test_query_matches_brute_force(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (removed_spans, kept_bytes) in zip(
            texts, brute_force_remove_repeats(texts, 200)
        )
    ]
    result = queries.suffix_array_dedup(spark, small_dir)
    assert collect_by_doc_id(result, *result.columns[1:]) == dict(enumerate(expected))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0


@given(st.lists(st.integers(0, 4), max_size=12))
def test_lcp_intervals_match_brute_force(lcp):
    padded = [0, *lcp, 0]
    expected = [
        (depth, start, end)
        for start in range(len(lcp))
        for end in range(start + 2, len(padded))
        if (depth := min(padded[start + 1 : end])) > max(padded[start], padded[end])
    ]
    assert sorted(lcp_intervals(lcp)) == sorted(expected)


def test_segments_with_longer_left_extension_form_separate_repeat():
    actual = find_maximal_repeats([b"1xyABcd", b"2xyABcd", b"3zyABcd"], [3, 3, 3], 2, 4)
    expected = [(1, 4, [0, 1, 2]), (2, 4, [0, 1])]
    assert (
        sorted((left, right, sorted(members)) for left, right, members in actual)
        == expected
    )
