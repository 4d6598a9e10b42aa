"""Benchmark decontamination using an Aho-Corasick automaton to match all test passages in one scan.

Benchmark items and documents share the same normalization: A-Z is lowercased, and a word is a run
of ASCII letters, digits and non-ASCII characters. Matching therefore ignores ASCII case,
punctuation and whitespace.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    size,
    sort_array,
    struct,
    xxhash64,
)

from meterhouse.llm.batches import as_bytes, slice_batches
from meterhouse.llm.frames import broadcast_if_small
from meterhouse.llm.shipping import ship_package
from meterhouse.llm.spans import merged, total_length
from meterhouse.sources.storage import materialize

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FINDINGS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "words": _SPANS_TYPE,
        "spans": _SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)
_MATCH_COLUMNS = ("words", "spans", "item_ids")
_SCAN_SCHEMA = (
    "doc_id long, text_hash long, n_words long, words array<struct<start: long, end: long>>,"
    " spans array<struct<start: long, end: long>>, item_ids array<string>"
)


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 10,
    bytes_per_automaton: int = 2**19,
) -> DataFrame:
    """Find the spans of each document that match the benchmark.

    ``benchmark_df`` has ``item_id`` and ``text``; a question and its answer may be separate rows
    with the same id. Each n-gram of ``ngram_size`` words is a pattern, and shorter rows are matched
    in full. An automaton uses about 400 times the memory of its items, so a benchmark larger than
    ``bytes_per_automaton`` is split into chunks, each requiring one corpus scan. A single chunk
    needs no shuffle.

    Returns per input row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (matched word count),
    ``spans`` (``start`` and ``end`` code point offsets of matches in the original text),
    ``item_ids`` (matched item ids, sorted as strings) and ``contaminated``.

    Null texts in either input have no words and never match. Items with a null id still match but
    are omitted from ``item_ids``. Duplicate rows and null document ids are scanned as usual; other
    columns are ignored.
    """
    if ngram_size < 1:
        raise ValueError("window_words must be at least 1")
    ship_package(documents_df.sparkSession)
    sc = documents_df.sparkSession.sparkContext
    texts_df = documents_df.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    matches_df, *other_match_dfs = [
        texts_df.mapInArrow(
            partial(_scan, sc.broadcast(items), ngram_size), _SCAN_SCHEMA
        )
        for items in _chunk_benchmark(benchmark_df, bytes_per_automaton)
    ]
    if other_match_dfs:
        matches_df = _merge_matches(
            matches_df, reduce(DataFrame.union, other_match_dfs)
        )
    return matches_df.select(
        "doc_id",
        "text_hash",
        "n_words",
        total_length(merged(col("words"))).alias("n_hit"),
        merged(col("spans")).alias("spans"),
        sort_array(array_distinct("item_ids")).alias("item_ids"),
        (size("words") > 0).alias("contaminated"),
    )


def drop_contaminated(documents_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, leaving other rows unchanged."""
    contaminated_df = materialize(
        findings_df.filter("contaminated").select("doc_id", "text_hash"), "leaks"
    )
    join_condition = documents_df["doc_id"].eqNullSafe(contaminated_df["doc_id"]) & (
        xxhash64(documents_df["text"]) == contaminated_df["text_hash"]
    )
    return documents_df.join(
        broadcast_if_small(contaminated_df), join_condition, "anti"
    )


def _merge_matches(matches_df: DataFrame, other_matches_df: DataFrame) -> DataFrame:
    """Append matches from other automata to each scanned row, deduplicating their match lists."""
    agg_exprs = (flatten(collect_set(name)).alias(name) for name in _MATCH_COLUMNS)
    join_key = struct("doc_id", "text_hash").alias("row")
    hits_df = (
        other_matches_df.filter(size("words") > 0)
        .groupBy(join_key)
        .agg(struct(*agg_exprs).alias("further"))
    )
    joined_df = matches_df.select("*", join_key).join(
        materialize(hits_df, "further-matches"), "row", "left"
    )
    return joined_df.withColumns(
        {
            name: coalesce(concat(name, f"further.{name}"), name)
            for name in _MATCH_COLUMNS
        }
    )


def _chunk_benchmark(
    benchmark_df: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield one or more chunks, each holding a single item or at most ``max_bytes`` of text."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in items_df.filter(col("text").isNotNull()).toLocalIterator():
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += len(text)
    yield chunk


def _pad_words(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends so that only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(
    items: list[tuple[str | None, bytes]], ngram_size: int
) -> ahocorasick.Automaton:
    item_ids_by_pattern = defaultdict(set)
    for item_id, text in items:
        words = text.translate(_NORMALIZATION_TABLE).split()
        width = min(ngram_size, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            item_ids_by_pattern[_pad_words(words[start : start + width]), width].add(
                item_id
            )
    automaton = ahocorasick.Automaton()
    for (pattern, width), item_ids in item_ids_by_pattern.items():
        automaton.add_word(pattern, (width, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan(
    broadcast_items: Broadcast, ngram_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automaton = _build_automaton(broadcast_items.value, ngram_size)
    for batch in slice_batches(batches, 2**22):
        rows = [_scan_text(text, automaton) for text in as_bytes(batch["text"])]
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), _FINDINGS_SCHEMA)
        ]
        names = ["doc_id", "text_hash", *_FINDINGS_SCHEMA.names]
        yield pa.record_batch([batch["doc_id"], batch["text_hash"], *arrays], names)


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton
) -> tuple[int, list, list, list]:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    padded = _pad_words(words)
    word_spans = []
    item_id_sets = set()
    position = 1
    end = 0
    for match_end, (width, item_ids) in (
        automaton.iter(padded) if len(automaton) else ()
    ):
        end += padded.count(" ", position, match_end + 1)
        position, start = match_end + 1, end - width
        while word_spans and word_spans[-1][1] > start:
            start = min(start, word_spans.pop()[0])
        word_spans.append((start, end))
        item_id_sets.add(item_ids)
    char_spans = _to_original_spans(normalized, word_spans) if word_spans else []
    return len(words), word_spans, char_spans, list(frozenset().union(*item_id_sets))


def _to_original_spans(
    normalized: bytes, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Convert word spans to code point offsets. Normalization preserves byte positions."""
    data = np.frombuffer(normalized, np.uint8)
    is_char_start = data & 0xC0 != 0x80
    in_word = data[is_char_start] != _SPACE
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).tolist()
    return [
        (boundaries[2 * start], boundaries[2 * end - 1]) for start, end in word_spans
    ]
