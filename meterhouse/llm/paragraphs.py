"""Deduplicate passages using MinHash LSH over paragraphs.

A paragraph is a line of at least ``min_words`` words. Comparing lines misses passages that are
embedded in otherwise different text, so each text is also split into overlapping *excerpts* of
``min_words`` words at content-defined positions. Any exact repeat of at least ``2 * min_words - 2``
words contains a full excerpt with the same boundaries in every occurrence. Paragraphs and excerpts
go through the same join, exact verification and clustering. Each duplicate excerpt then seeds a
removal span that is extended word by word to both ends of the repeat.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    log,
    size,
    struct,
    when,
)

from meterhouse.llm import spans
from meterhouse.llm.batches import (
    GOLDEN_GAMMA,
    mix64,
    concat_ranges,
    find_run_offsets,
    slice_batches,
)
from meterhouse.llm.frames import (
    Workspace,
    broadcast_if_small,
    select_texts_with_id,
    deduplicate_by_id,
)
from meterhouse.llm.shared_keys import find_shared_keys
from meterhouse.llm.shingles import (
    SHINGLE_WORDS,
    Passages,
    TokenizedTexts,
    find_minimizers,
)
from meterhouse.llm.tiles import Jaccard, find_similarity_components
from meterhouse.sources.storage import materialize

_BITMAP_BITS = 256
_BYTES_PER_WORD = 6

_EXTENSIONS_SCHEMA = (
    "doc_id long, part int, side int, wording long, start long, end long"
)


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` bands of ``rows`` MinHash values. Paragraphs collide if any band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``similarity``."""
        if not 0 < recall < 1:
            raise ValueError("The recall must lie between 0 and 1")
        for rows in range(max_hashes, 0, -1):
            band_match_prob = min(similarity**rows, recall)
            bands = math.ceil(math.log1p(-recall) / math.log1p(-band_match_prob))
            if bands * rows <= max_hashes or rows == 1:
                return cls(bands, rows)

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a matrix of LSH keys with one row per run of shingles and one column per band."""
        hashes = (shingles >> 16).astype(np.uint32)
        multipliers = mix64(np.arange(self.bands * self.rows)).astype(np.uint32) | 1
        keys = np.tile(mix64(np.arange(self.bands))[:, None], len(offsets) - 1)
        for i, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(hashes * multiplier, offsets[:-1])
            keys[i // self.rows] = (keys[i // self.rows] + min_hashes) * GOLDEN_GAMMA
        return mix64(keys.T)


def find_paragraph_clusters(
    documents: DataFrame,
    similarity: float = 0.75,
    recall: float = 0.995,
    min_words: int = 26,
) -> DataFrame:
    """Cluster near-duplicate paragraphs and excerpts, both within and across documents.

    Candidate pairs are linked if the exact Jaccard similarity of their five-word shingles is at
    least ``similarity``. Paragraphs at that threshold become candidates with probability ``recall``,
    which increases with similarity. Excerpts become candidates if they are equal ignoring
    whitespace and ASCII case.

    Returns ``doc_id``, ``part``, the byte range ``start`` to ``end``, ``class_size``, and
    ``first``, the ``doc_id`` and ``part`` of the earliest passage in the connected component. See
    :func:`remove_repeated_paragraphs` for how nulls and duplicate ids are handled.
    """
    return _cluster_passages(
        deduplicate_by_id(documents.select("doc_id", "text")),
        similarity,
        recall,
        min_words,
    )


def remove_repeated_paragraphs(
    documents: DataFrame,
    similarity: float = 0.75,
    recall: float = 0.995,
    min_words: int = 26,
) -> DataFrame:
    """Remove all but the earliest passage of each cluster from :func:`find_paragraph_clusters`.

    An excerpt's removal span is extended in both directions while the words match those around any
    earlier occurrence, so a later copy of at least ``2 * min_words - 2`` words is removed entirely.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_repeated`` (its number of
    clustered passages, including retained ones), the ``removed`` byte spans and ``n_removed_bytes``.
    Null texts and texts without repeats are unchanged. Rows are deduplicated by id, keeping the
    lexicographically greatest text. Rows with a null id are excluded from matching and pass through
    unchanged. Other columns are ignored.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    clusters = _cluster_passages(documents, similarity, recall, min_words)
    removals = _compute_removal_spans(
        select_texts_with_id(documents), clusters, min_words
    )
    removed = spans.or_empty(col("removed"))
    remaining_text = spans.concat_pieces(
        spans.split_around_spans(col("text").cast("binary"), removed)
    )
    removals = broadcast_if_small(removals, spans.estimate_row_bytes(col("removed")))
    return documents.join(removals, "doc_id", "left").select(
        "doc_id",
        when(size(removed) > 0, remaining_text).otherwise(col("text")).alias("text"),
        coalesce("n_repeated", lit(0)).alias("n_repeated"),
        removed.alias("removed"),
        spans.total_length(removed).alias("n_removed_bytes"),
    )


def _cluster_passages(
    documents: DataFrame, similarity: float, recall: float, min_words: int
) -> DataFrame:
    if min_words < SHINGLE_WORDS:
        raise ValueError(f"min_words must be at least {SHINGLE_WORDS}")
    jaccard = Jaccard.of(similarity)
    banding = Banding.tuned(similarity, recall)
    texts = select_texts_with_id(documents)
    keys_per_byte = (banding.bands / 2 + 2) / (min_words * _BYTES_PER_WORD)
    centrality = F.sum(col("n") * log("frequency")).over(
        Window.partitionBy("doc_id", "part")
    )
    with Workspace(documents.sparkSession) as workspace:
        compute_keys = partial(_compute_band_keys, banding, min_words)
        collisions = find_shared_keys(
            workspace, texts, compute_keys, keys_per_byte
        ).groups
        candidates = collisions.withColumns(
            {"reach": lit(None).cast("long"), "centrality": centrality}
        ).drop("n", "frequency")
        extract_passages = partial(_extract_passages, min_words)
        components = find_similarity_components(
            workspace,
            texts,
            workspace.store(candidates),
            extract_passages,
            jaccard,
            _BITMAP_BITS,
        )
        return materialize(components.filter("class_size > 1"), "paragraph-clusters")


def _compute_removal_spans(
    texts: DataFrame, clusters: DataFrame, min_words: int
) -> DataFrame:
    """Compute ``n_repeated`` and the ``removed`` spans for each document with a clustered passage.

    An excerpt's extension is removed if any earlier excerpt has an extension with the same content.
    Comparing with only the first excerpt in the cluster is not enough, as its context may contain
    less of the repeat.
    """
    passage_id = struct("doc_id", "part")
    span = spans.span(col("start"), col("end"))
    is_duplicate = passage_id != col("first")
    with Workspace(texts.sparkSession) as workspace:
        base_removals = clusters.groupBy("doc_id").agg(
            count("*").alias("n_repeated"),
            spans.merged(collect_list(when(is_duplicate, span))).alias("removed"),
        )
        base_removals = workspace.store(base_removals)
        seeds = clusters.filter(is_duplicate).withColumn(
            "side", explode(array(lit(-1), lit(1)))
        )
        extensions = workspace.store(
            _build_extensions(workspace, texts, seeds, base_removals, min_words)
        )

        sides_to_extend = (
            extensions.select("doc_id", "part", "side")
            .distinct()
            .join(clusters, ["doc_id", "part"])
            .groupBy("first", "side")
            .agg(F.max(passage_id).alias("last"))
        )
        earlier_seeds = clusters.join(workspace.store(sides_to_extend), "first").filter(
            passage_id < col("last")
        )
        first_occurrences = (
            _build_extensions(
                workspace, texts, earlier_seeds, base_removals.limit(0), min_words
            )
            .groupBy("wording")
            .agg(F.min(passage_id).alias("earliest"))
        )
        extended_spans = (
            extensions.join(workspace.store(first_occurrences), "wording")
            .filter(passage_id > col("earliest"))
            .groupBy("doc_id")
            .agg(collect_list(span).alias("grown"))
        )
        removed = spans.merged(concat("removed", spans.or_empty(col("grown"))))
        removals = (
            base_removals.join(extended_spans, "doc_id", "left")
            .withColumn("removed", removed)
            .drop("grown")
        )
        return materialize(removals, "paragraph-removals")


def _build_extensions(
    workspace: Workspace,
    texts: DataFrame,
    seeds: DataFrame,
    removals: DataFrame,
    min_words: int,
) -> DataFrame:
    """Extend each excerpt in ``seeds`` one word at a time, backward (``side`` -1) or forward.

    Returns the byte range and content hash (``wording``) of each extension that is not already
    covered by ``removals``.
    """
    doc_seeds = seeds.groupBy("doc_id").agg(
        collect_list(struct("part", "side")).alias("seeds")
    )
    removed = spans.or_empty(col("removed")).alias("removed")
    doc_seeds = workspace.store(
        doc_seeds.join(removals, "doc_id", "left").select("doc_id", "seeds", removed)
    )
    doc_seeds = broadcast_if_small(
        doc_seeds, spans.estimate_row_bytes(col("removed")) + 32 * size("seeds")
    )
    return texts.join(doc_seeds, "doc_id").mapInArrow(
        partial(_extend_excerpts, min_words), _EXTENSIONS_SCHEMA
    )


def _extend_excerpts(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend each seed by up to ``min_words - 2`` words. Any longer repeat contains another excerpt."""
    n_seed_shingles = min_words - SHINGLE_WORDS + 1
    added_words = np.arange(1, min_words - 1)
    steps = np.arange(n_seed_shingles + len(added_words))
    weights = mix64(steps) | 1
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"])
        seeds, side = _select_seed_excerpts(min_words, words, batch["seeds"])
        row = seeds.row[:, None]
        is_forward = side[:, None] > 0
        shingle_indices = seeds.first[:, None] + np.where(
            is_forward, steps, n_seed_shingles - 1 - steps
        )
        hash_terms = words.shingles.take(shingle_indices, mode="clip") * weights
        content_hashes = np.cumsum(hash_terms, axis=1)[:, n_seed_shingles:] + is_forward
        first_word = seeds.first[:, None] - added_words * ~is_forward
        last_word = seeds.end[:, None] - 1 + added_words * is_forward
        start = words.starts.take(first_word, mode="clip")
        end = words.ends.take(last_word, mode="clip")
        is_candidate = (first_word >= words.bounds[row]) & (
            last_word < words.bounds[row + 1]
        )
        is_candidate &= ~_is_covered(words, batch["removed"], start, end)
        seed_indices = np.nonzero(is_candidate)[0]
        text_starts = words.text_starts[seeds.row[seed_indices]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(seeds.row[seed_indices]),
                "part": seeds.part[seed_indices].astype(np.int32),
                "side": side[seed_indices],
                "wording": content_hashes[is_candidate].view(np.int64),
                "start": start[is_candidate] - text_starts,
                "end": end[is_candidate] - text_starts,
            }
        )


def _select_seed_excerpts(
    min_words: int, words: TokenizedTexts, seeds: pa.ListArray
) -> tuple[Passages, np.ndarray]:
    """Return the excerpts listed in each text's ``seeds`` and the direction in which to extend each."""
    line_bounds = _find_line_bounds(words, min_words)
    passages = _number_passages(
        words, line_bounds, _find_excerpt_bounds(words, min_words)
    )
    passage_keys = passages.row << 32 | passages.part
    sort_order = np.argsort(passage_keys)
    row = np.repeat(np.arange(len(seeds)), seeds.value_lengths())
    part, side = (field.to_numpy() for field in seeds.flatten().flatten())
    passage_indices = sort_order[
        np.searchsorted(passage_keys, row << 32 | part, sorter=sort_order)
    ]
    is_excerpt = passage_indices >= len(line_bounds[0])
    return passages.take(passage_indices[is_excerpt]), side[is_excerpt]


def _is_covered(
    words: TokenizedTexts, removed: pa.ListArray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Check whether each range of ``words.data`` is within one of its text's merged ``removed`` spans."""
    text_starts = np.repeat(words.text_starts[:-1], removed.value_lengths())
    span_starts, span_ends = (
        np.append(0, text_starts + field.to_numpy())
        for field in removed.flatten().flatten()
    )
    return end <= span_ends[np.searchsorted(span_starts, start, side="right") - 1]


def _find_line_bounds(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    newline_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    bounds = np.searchsorted(words.starts, newline_offsets)
    paragraph_indices = np.flatnonzero(np.diff(bounds) >= min_words)
    return bounds[paragraph_indices], bounds[paragraph_indices + 1]


def _find_excerpt_bounds(
    words: TokenizedTexts, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return excerpt word ranges, starting at the minimizer of each window of ``length - 1`` shingles."""
    minimizers = find_minimizers(words.shingles, length - 1)
    minimizers = minimizers[words.words_left[: len(minimizers)] >= 2 * length - 2]
    starts = minimizers[find_run_offsets(minimizers)[:-1]]
    return starts, starts + length


def _number_passages(
    words: TokenizedTexts, *word_ranges: tuple[np.ndarray, np.ndarray]
) -> Passages:
    """Concatenate ``word_ranges`` into passages, numbering parts by position within each text."""
    starts, ends = map(np.concatenate, zip(*word_ranges))
    row = np.searchsorted(words.bounds, starts, side="right") - 1
    part = np.empty_like(row)
    passage_counts = np.bincount(row)
    part[np.argsort(starts, kind="stable")] = concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    return Passages(row, part, starts, ends)


def _extract_passages(min_words: int, words: TokenizedTexts) -> Passages:
    return _number_passages(
        words,
        _find_line_bounds(words, min_words),
        _find_excerpt_bounds(words, min_words),
    )


def _compute_band_keys(
    banding: Banding, min_words: int, words: TokenizedTexts
) -> tuple[Passages, np.ndarray, np.ndarray]:
    """Compute one key per band for each paragraph, and one key over all shingles for each excerpt."""
    line_bounds = _find_line_bounds(words, min_words)
    passages = _number_passages(
        words, line_bounds, _find_excerpt_bounds(words, min_words)
    )
    is_line = np.arange(len(passages.row)) < len(line_bounds[0])
    line_keys = banding.keys(*words.shingles_of(passages.take(is_line)))
    shingles, offsets = words.shingles_of(passages.take(~is_line))
    keys = np.concatenate((line_keys.ravel(), np.add.reduceat(shingles, offsets[:-1])))
    return passages, keys, np.where(is_line, banding.bands, 1)
