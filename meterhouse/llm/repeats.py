"""Exact substring deduplication using suffix arrays partitioned by content.

Every window of ``min_bytes`` has an *anchor*: its minimizer, the quarter-length substring with the
smallest hash. Equal windows therefore have equal anchors. Consecutive windows with the same anchor
form a *segment*, giving about one segment per 75 bytes at the default length. Only segments whose
anchor occurs more than once can contain a repeat. These are deduplicated by content and
repartitioned by anchor, and each task scans the suffix array of its partition
(:mod:`meterhouse.llm.suffix_array`). Equal windows always reach the same task, so no repeat is missed.

To avoid skew, an anchor with very many distinct segments, such as boilerplate within unique text, is
not sent to a single task. Its segments are repartitioned using whole windows as anchors.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from meterhouse.llm import batches, spans
from meterhouse.llm.frames import (
    Workspace,
    broadcast_if_small,
    select_texts_with_id,
    let,
    deduplicate_by_id,
    spread,
)
from meterhouse.llm.shingles import find_minimizers
from meterhouse.llm.shipping import ship_package
from meterhouse.llm.suffix_array import common_prefix_length, find_maximal_repeats
from meterhouse.sources.storage import materialize

SEGMENTS_PER_ANCHOR = 16_384

_CONTEXT_GROWTH_FACTOR = 4

_SEGMENT_KEYS = ["anchor", "digest"]
_SEGMENTS_SCHEMA = "doc_id long, copies int, start int, length int, offset int, anchor long, digest long"
_REPEAT_LISTS_SCHEMA = (
    "anchor long, digest long, repeats array<struct<start: long, end: long, id: long>>"
)


def find_repeat_groups(
    documents: DataFrame,
    min_bytes: int = 200,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return all occurrences of each maximal repeat as ``repeat_id``, ``doc_id``, ``start`` and ``end``.

    Each repeated substring of ``min_bytes`` is extended in both directions while all of its
    occurrences match. A passage within it that has additional occurrences also forms its own group.
    The groups do not depend on ``segments_per_anchor``. Offsets are in bytes. See
    :func:`remove_repeats` for how nulls and duplicate ids are handled.
    """
    texts = select_texts_with_id(deduplicate_by_id(documents.select("doc_id", "text")))
    with Workspace(documents.sparkSession) as workspace:
        locations, segment_repeats = _find_segment_repeats(
            workspace, texts, min_bytes, segments_per_anchor
        )
        occurrences = locations.join(segment_repeats, _SEGMENT_KEYS).withColumn(
            "repeat", explode("repeats")
        )
        doc_offsets = [
            (col("start") + col("repeat")[c]).alias(c) for c in ("start", "end")
        ]
        fragments = workspace.store(
            occurrences.select("repeat.id", "doc_id", *doc_offsets)
        )
        merged_repeats = workspace.store(_merge_adjacent_repeats(workspace, fragments))
        return materialize(
            _extend_to_maximal_repeats(workspace, texts, merged_repeats, min_bytes),
            "repeat-groups",
        )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs at more than one position.

    All occurrences are removed, including those within one document, and matches never cross
    document boundaries. Returns the input columns and adds or overwrites ``n_bytes`` (the length
    before removal), the ``removed`` byte spans and ``kept_bytes``. ``text`` is replaced with the kept
    bytes, excluding any partial characters left at span boundaries.

    Null texts are treated as empty and remain null. Rows are deduplicated by id, keeping the row with
    the lexicographically greatest text. Rows with a null id are excluded from matching and pass
    through unchanged.
    """
    documents = deduplicate_by_id(documents)
    with Workspace(documents.sparkSession) as workspace:
        locations, segment_repeats = _find_segment_repeats(
            workspace, select_texts_with_id(documents), min_bytes, segments_per_anchor
        )
        # All repeats in a segment contain its anchor, so their union is one contiguous range.
        covered_ranges = segment_repeats.select(
            *_SEGMENT_KEYS,
            array_min("repeats.start").alias("first"),
            array_max("repeats.end").alias("last"),
        )
        removal_span = spans.span(
            col("start") + col("first"), col("start") + col("last")
        )
        removals = materialize(
            locations.join(workspace.store(covered_ranges), _SEGMENT_KEYS)
            .groupBy("doc_id")
            .agg(spans.merged(collect_list(removal_span)).alias("removed")),
            "repeated-spans",
        )
    removals = broadcast_if_small(removals, spans.estimate_row_bytes(col("removed")))
    joined = documents.drop("removed").join(removals, "doc_id", "left")
    text_bytes = coalesce("text", lit("")).cast("binary")
    removed = col("removed")
    remaining_text = spans.concat_pieces(
        spans.split_around_spans(
            text_bytes, spans.align_to_char_boundaries(text_bytes, removed)
        )
    )
    return (
        joined.withColumn("removed", spans.or_empty(removed))
        .withColumn("n_bytes", octet_length(text_bytes).cast("long"))
        .withColumn(
            "kept_bytes",
            spans.concat_pieces(spans.split_around_spans(text_bytes, removed)).cast(
                "binary"
            ),
        )
        .withColumn(
            "text", when(size(removed) > 0, remaining_text).otherwise(col("text"))
        )
    )


def _merge_adjacent_repeats(workspace: Workspace, fragments: DataFrame) -> DataFrame:
    """Merge repeats from adjacent segments that have the same set of occurrences."""
    origins = fragments.groupBy("id").agg(
        F.min(struct("doc_id", "start"))["start"].alias("origin")
    )
    fragments = fragments.join(workspace.store(origins), "id").withColumn(
        "shift", expr("start - origin")
    )
    fragments = workspace.store(fragments)
    layout_hashes = fragments.groupBy("id").agg(
        bit_xor(xxhash64("doc_id", "shift")).alias("layout")
    )
    merged_spans = spans.merged(collect_list(spans.span(col("start"), col("end"))))
    return (
        fragments.join(workspace.store(layout_hashes), "id")
        .groupBy("layout", "doc_id", "shift")
        .agg(inline(merged_spans))
        .selectExpr(
            "xxhash64(layout, start - shift) AS repeat_id", "doc_id", "start", "end"
        )
    )


def _extend_to_maximal_repeats(
    workspace: Workspace, texts: DataFrame, groups: DataFrame, reach: int
) -> DataFrame:
    """Extend each group while all of its occurrences match, and deduplicate the resulting groups.

    Each iteration compares ``reach`` bytes of context on each side. Groups that match for the full
    context on either side continue to the next iteration with a larger context.
    """
    finished = groups.limit(0)
    while not groups.isEmpty():
        extended = workspace.store(
            groups.join(
                workspace.store(
                    _measure_common_context(workspace, texts, groups, reach)
                ),
                "repeat_id",
            ).select(
                "repeat_id",
                "doc_id",
                (col("start") - col("before")).alias("start"),
                (col("end") + col("after")).alias("end"),
                (greatest("before", "after") == reach).alias("open"),
            )
        )
        finished = finished.union(extended.filter("not open").drop("open"))
        groups = workspace.store(
            _deduplicate_groups(workspace, extended.filter("open").drop("open"))
        )
        reach *= _CONTEXT_GROWTH_FACTOR
    return _deduplicate_groups(workspace, finished)


def _deduplicate_groups(workspace: Workspace, groups: DataFrame) -> DataFrame:
    """Keep one group per repeated substring, using the hash of its first occurrence as its id."""
    canonical_ids = (
        groups.groupBy("repeat_id")
        .agg(F.min(struct("doc_id", "start", "end")).alias("first"))
        .groupBy("first")
        .agg(F.min("repeat_id").alias("repeat_id"))
    )
    return groups.join(workspace.store(canonical_ids), "repeat_id").select(
        xxhash64("first").alias("repeat_id"), "doc_id", "start", "end"
    )


def _measure_common_context(
    workspace: Workspace, texts: DataFrame, groups: DataFrame, reach: int
) -> DataFrame:
    """Count the matching bytes ``before`` and ``after`` all occurrences of each group, up to ``reach``."""
    doc_ids = workspace.store(groups.select("doc_id").distinct())
    doc_occurrences = groups.groupBy("doc_id").agg(
        collect_list(struct("repeat_id", "start", "end")).alias("places")
    )
    min_max_exprs = (
        agg_func(side) for side in ("before", "after") for agg_func in (F.min, F.max)
    )
    return (
        texts.join(broadcast_if_small(doc_ids), "doc_id", "semi")
        .join(doc_occurrences, "doc_id")
        .mapInArrow(
            partial(_extract_contexts, reach),
            "repeat_id long, before binary, after binary",
        )
        .groupBy("repeat_id")
        .agg(array(*min_max_exprs).alias("extremes"))
        .mapInArrow(
            _compute_common_prefix_lengths, "repeat_id long, before long, after long"
        )
    )


def _extract_contexts(
    reach: int, text_batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract up to ``reach`` bytes on each side of every occurrence, reversing the left context."""
    chunk_size = batches.SLICE_BYTES // reach + 1
    for batch in batches.slice_batches(text_batches):
        documents = zip(batches.as_bytes(batch["text"]), batch["places"].to_pylist())
        occurrences = [
            (data, *location.values())
            for data, locations in documents
            for location in locations
        ]
        for chunk_start in range(0, len(occurrences), chunk_size):
            rows = [
                (
                    repeat_id,
                    data[max(start - reach, 0) : start][::-1],
                    data[end : end + reach],
                )
                for data, repeat_id, start, end in occurrences[
                    chunk_start : chunk_start + chunk_size
                ]
            ]
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), ["repeat_id", "before", "after"]
            )


def _compute_common_prefix_lengths(
    group_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the longest common prefix length of each group's contexts on each side.

    The common prefix of the lexicographic minimum and maximum is shared by all contexts.
    """
    for batch in group_batches:
        min_max_contexts = batch["extremes"].to_pylist()
        before = np.array(
            [common_prefix_length(*row[:2]) for row in min_max_contexts], np.int64
        )
        after = np.array(
            [common_prefix_length(*row[2:]) for row in min_max_contexts], np.int64
        )
        yield pa.record_batch(
            {"repeat_id": batch["repeat_id"], "before": before, "after": after}
        )


def _find_segment_repeats(
    workspace: Workspace, texts: DataFrame, min_bytes: int, segments_per_anchor: int
) -> tuple[DataFrame, DataFrame]:
    """Return the locations of candidate segments and the ``repeats`` within each distinct segment."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    ship_package(texts.sparkSession)
    anchor_bytes = max(min_bytes // 4, 1)
    texts = texts.select("doc_id", col("text").cast("binary"), lit(1).alias("copies"))
    locations, distinct_segments = _find_candidate_segments(
        workspace, texts, anchor_bytes, min_bytes
    )
    anchor_counts = distinct_segments.groupBy("anchor").count()
    hot_anchors = workspace.store(
        anchor_counts.filter(col("count") > segments_per_anchor).select("anchor")
    )
    segment_repeats = _scan(
        workspace,
        texts,
        distinct_segments.join(hot_anchors, "anchor", "anti"),
        anchor_bytes,
        min_bytes,
    )
    if hot_anchors.isEmpty():
        return locations, segment_repeats
    hot_segments = _with_content(
        workspace, texts, distinct_segments.join(hot_anchors, "anchor", "semi")
    )
    return locations, segment_repeats.unionByName(
        _scan_by_window(workspace, hot_segments, min_bytes)
    )


def _scan_by_window(
    workspace: Workspace, segments: DataFrame, min_bytes: int
) -> DataFrame:
    """Find repeats by treating each distinct segment as a document, with whole windows as anchors."""
    segments = workspace.store(
        segments.withColumn("doc_id", monotonically_increasing_id())
    )
    texts = segments.select("doc_id", "text", "copies")
    locations, distinct_windows = _find_candidate_segments(
        workspace, texts, min_bytes, min_bytes
    )
    window_repeats = workspace.store(
        _scan(workspace, texts, distinct_windows, min_bytes, min_bytes)
    )
    window_span = spans.span(col("start"), col("start") + min_bytes)
    return (
        locations.join(window_repeats, _SEGMENT_KEYS)
        .groupBy("doc_id")
        .agg(
            collect_list(window_span.withField("id", col("repeats")[0]["id"])).alias(
                "repeats"
            )
        )
        .join(segments, "doc_id")
        .select(*_SEGMENT_KEYS, "repeats")
    )


def _find_candidate_segments(
    workspace: Workspace, texts: DataFrame, anchor_bytes: int, min_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return all locations of segments with a repeated anchor, and one location per distinct segment.

    ``copies`` is the segment's occurrence count, capped at 2.
    """
    segment_texts = partial(_segment_texts, anchor_bytes, min_bytes)
    segments = workspace.store(
        spread(texts).mapInArrow(segment_texts, _SEGMENTS_SCHEMA)
    )
    anchor_counts = segments.groupBy("anchor").agg(F.sum("copies").alias("n"))
    repeated_anchors = workspace.store(anchor_counts.filter("n > 1").select("anchor"))
    locations = workspace.store(segments.join(repeated_anchors, "anchor", "semi"))
    distinct_segments = locations.groupBy(*_SEGMENT_KEYS).agg(
        F.min(struct("doc_id", "start", "length", "offset")).alias("place"),
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
    )
    return locations, workspace.store(
        distinct_segments.select(*_SEGMENT_KEYS, "copies", "place.*")
    )


def _with_content(
    workspace: Workspace, texts: DataFrame, segments: DataFrame
) -> DataFrame:
    fields = (*_SEGMENT_KEYS, "copies", "offset")
    doc_ids = workspace.store(segments.select("doc_id").distinct())
    doc_segments = segments.groupBy("doc_id").agg(
        collect_list(struct(*fields, "start", "length")).alias("requests")
    )

    def extract_segment(text: Column, segment: Column) -> Column:
        content = substring(text, segment["start"] + 1, segment["length"])
        return struct(
            *(segment[name].alias(name) for name in fields), content.alias("text")
        )

    # Extract substrings before exploding so that a long text is read once, not once per segment.
    contents = let(
        col("text"),
        lambda text: transform(
            "requests", lambda segment: extract_segment(text, segment)
        ),
    )
    texts = texts.join(broadcast_if_small(doc_ids), "doc_id", "semi")
    return texts.join(doc_segments, "doc_id").select(inline(contents))


def _scan(
    workspace: Workspace,
    texts: DataFrame,
    segments: DataFrame,
    anchor_bytes: int,
    min_bytes: int,
) -> DataFrame:
    return (
        _with_content(workspace, texts, segments)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_list_repeats, anchor_bytes, min_bytes), _REPEAT_LISTS_SCHEMA
        )
    )


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by prefix doubling, starting from eight bytes."""
    prefix_length = min(length, 8)
    hashes = (
        batches.sliding_uint64(data)[: len(data) - prefix_length + 1]
        << 64 - 8 * prefix_length
    )
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        hashes *= batches.GOLDEN_GAMMA
        hashes = (hashes[:-step] ^ hashes[:-step] >> 29) + hashes[step:]
        prefix_length += step
    return (hashes ^ hashes >> 32) * batches.GOLDEN_GAMMA


def _segment_texts(
    anchor_bytes: int, min_bytes: int, text_batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(text_batches):
        texts = batches.as_bytes(batch["text"])
        buffer = b"".join(texts)
        text_offsets = batches.counts_to_offsets([len(text) for text in texts])
        chunk_size = 4 * batches.SLICE_BYTES
        for chunk_start in range(0, len(buffer) - min_bytes + 1, chunk_size):
            # Overlap the chunks so that a segment starting in this chunk is read in full.
            lookback = min(chunk_start, 1)
            chunk = buffer[
                chunk_start - lookback : chunk_start + chunk_size + 2 * min_bytes
            ]
            hashes = _hash_substrings(chunk, anchor_bytes)
            row, start, end, anchor = _find_window_runs(
                find_minimizers(hashes, min_bytes - anchor_bytes + 1),
                text_offsets - chunk_start + lookback,
                min_bytes,
            )
            in_chunk = (start >= lookback) & (start < chunk_size + lookback)
            row, start, end, anchor = (
                row[in_chunk],
                start[in_chunk],
                end[in_chunk],
                anchor[in_chunk],
            )
            digests = [
                xxh3_64_intdigest(chunk[lo:hi])
                for lo, hi in zip(start.tolist(), end.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "copies": batch["copies"].take(row),
                    "start": (
                        start + chunk_start - lookback - text_offsets[row]
                    ).astype(np.int32),
                    "length": (end - start).astype(np.int32),
                    "offset": (anchor - start).astype(np.int32),
                    "anchor": hashes[anchor].view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                }
            )


def _find_window_runs(
    anchors: np.ndarray, text_offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and anchor of each run of windows sharing an anchor and a text."""
    boundaries = np.concatenate(
        (batches.find_run_offsets(anchors), text_offsets, text_offsets - min_bytes + 1)
    )
    boundaries = np.sort(boundaries.clip(0, len(anchors)))
    start = boundaries[:-1]
    end = boundaries[1:] + min_bytes - 1
    row = (
        np.minimum(
            np.searchsorted(text_offsets, start, side="right"), len(text_offsets) - 1
        )
        - 1
    )
    is_valid = (boundaries[1:] > start) & (end <= text_offsets[row + 1])
    return row[is_valid], start[is_valid], end[is_valid], anchors[start[is_valid]]


def _list_repeats(
    anchor_bytes: int, min_bytes: int, partition: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_key(partition, "anchor"):
        expanded_rows = np.repeat(np.arange(batch.num_rows), batch["copies"])
        contents = batches.as_bytes(batch["text"].take(expanded_rows))
        anchor_offsets = batch["offset"].to_numpy()[expanded_rows]
        member_indices = []
        group_sizes = []
        repeat_metadata = []
        for left, right, members in find_maximal_repeats(
            contents, anchor_offsets.tolist(), anchor_bytes, min_bytes
        ):
            offset = anchor_offsets[members[0]]
            repeat_id = (
                xxh3_64_intdigest(contents[members[0]][offset - left : offset + right])
                >> 1
            )
            member_indices += members
            group_sizes.append(len(members))
            repeat_metadata.append((left, right, repeat_id))

        # Deduplicate (segment, repeat) pairs, as segments with copies were added to the suffix array twice.
        repeat_indices = np.repeat(np.arange(len(group_sizes)), group_sizes)
        packed_pairs = np.sort(expanded_rows[member_indices] << 32 | repeat_indices)
        packed_pairs = packed_pairs[batches.find_run_offsets(packed_pairs)[:-1]]
        row = packed_pairs >> 32
        left, right, repeat_id = (
            np.array(repeat_metadata, np.int64)
            .reshape(-1, 3)[packed_pairs & 2**32 - 1]
            .T
        )
        anchor = batch["offset"].to_numpy()[row]
        list_offsets = batches.find_run_offsets(row)
        repeats = pa.StructArray.from_arrays(
            [anchor - left, anchor + right, repeat_id.copy()], ["start", "end", "id"]
        )
        repeat_lists = pa.ListArray.from_arrays(list_offsets.astype(np.int32), repeats)
        yield batch.select(_SEGMENT_KEYS).take(row[list_offsets[:-1]]).append_column(
            "repeats", repeat_lists
        )
