"""Cluster similar passages with a set similarity join over size-banded candidate groups.

A *tile* contains the passages of one candidate group whose set sizes fall in one band. Each
passage's shingles are hashed into a parity (XOR) bitmap. Every differing bit implies a shingle in
only one of the two sets, so a popcount gives an upper bound on their overlap (Sandes, Teodoro and
Melo, 2020, "Bitmap filter: speeding up exact set similarity joins with bitwise operations"). Pairs
that pass the filter are verified by intersecting their sorted shingle arrays.

Connected components only require a spanning set of edges. Identical sets are deduplicated first.
Each passage is then compared with a *pivot*, the most central passage in its tiles, which connects
a cluster of near-duplicates in linear time. Finally, all pairs still in different components are
searched.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from meterhouse.llm import components
from meterhouse.llm.batches import (
    as_bytes,
    to_binary_array,
    concat_ranges,
    find_run_offsets,
    slice_batches,
    rebatch_by_key,
)
from meterhouse.llm.frames import Workspace, broadcast_if_small
from meterhouse.llm.shingles import Passages, TokenizedTexts

_PASSAGES_PER_CELL = 1024
_PAIRS_PER_STEP = 2**17
_FIRST_QUOTA = 8
_QUOTA_GROWTH_FACTOR = 32

_SHINGLE_SETS_SCHEMA = "doc_id long, part int, start long, end long, size long, bitmap binary, shingles binary"


@dataclass(frozen=True)
class Jaccard:
    """Check that Jaccard similarity is at least ``threshold``, using integer arithmetic."""

    threshold: Fraction

    @classmethod
    def of(cls, similarity: float) -> "Jaccard":
        """Create a check from a threshold such as 0.75, interpreted as a decimal fraction."""
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must lie above 0 and be at most 1")
        return cls(Fraction(similarity).limit_denominator(10**6))

    def reached(self, overlap, sum_of_sizes):
        """Return whether the overlap meets the threshold. Accepts scalars, arrays or columns."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (denominator + numerator) >= sum_of_sizes * numerator


def find_similarity_components(
    workspace: Workspace,
    texts: DataFrame,
    candidates: DataFrame,
    extract_passages: Callable[[TokenizedTexts], Passages],
    jaccard: Jaccard,
    bitmap_bits: int,
) -> DataFrame:
    """Find connected components of passages that share a candidate group and meet the threshold.

    ``candidates`` is a materialized table of ``doc_id``, ``part``, ``group``, ``reach`` (the
    passage's maximum overlap with any match that must be found through this group; null if unknown)
    and the passage's ``centrality``. Returns each candidate passage with its byte range (``start``,
    ``end``), ``class_size`` and ``first``, the minimum (``doc_id``, ``part``) in its component.
    """
    shingle_sets = workspace.store(
        _build_shingle_sets(workspace, texts, candidates, extract_passages, bitmap_bits)
    )
    earliest = F.min(struct("doc_id", "part", "item", "size")).alias("earliest")
    digest_groups = shingle_sets.groupBy("digest").agg(
        earliest, F.count("*").alias("n")
    )
    distinct_sets = workspace.store(digest_groups.select("digest", "n", "earliest.*"))
    tiles = workspace.store(
        _assign_tiles(candidates.join(distinct_sets, ["doc_id", "part"]), jaccard)
    )
    tiles = workspace.store(_with_pivots(workspace, tiles, jaccard))
    pivot_pairs = tiles.groupBy("item").agg(F.max("leader")["item"].alias("partner"))
    edges = _verify_pairs(
        workspace,
        workspace.store(pivot_pairs.filter("item != partner")),
        shingle_sets,
        jaccard,
    )
    forest = components.flatten(workspace, edges.toDF("node", "root"))
    forest = _link_remaining_pairs(workspace, tiles, shingle_sets, forest, jaccard)

    distinct_sets = workspace.store(
        components.with_root(distinct_sets, forest, "item", "root")
    )
    clusters = distinct_sets.groupBy("root").agg(
        F.min(struct("doc_id", "part")).alias("first"), F.sum("n").alias("class_size")
    )
    clusters = distinct_sets.select("digest", "root").join(
        workspace.store(clusters), "root"
    )
    return shingle_sets.join(clusters, "digest").select(
        "doc_id", "part", "start", "end", "class_size", "first"
    )


def _build_shingle_sets(
    workspace: Workspace,
    texts: DataFrame,
    candidates: DataFrame,
    extract_passages: Callable[[TokenizedTexts], Passages],
    bitmap_bits: int,
) -> DataFrame:
    candidate_parts = workspace.store(
        candidates.groupBy("doc_id").agg(collect_set("part").alias("parts"))
    )
    return (
        texts.join(
            broadcast_if_small(candidate_parts, 48 + 4 * F.size("parts")), "doc_id"
        )
        .mapInArrow(
            partial(_encode_shingle_sets, extract_passages, bitmap_bits),
            _SHINGLE_SETS_SCHEMA,
        )
        .withColumn("digest", unhex(md5("shingles")))
        .withColumn("item", monotonically_increasing_id())
    )


def _encode_shingle_sets(
    extract_passages: Callable[[TokenizedTexts], Passages],
    bitmap_bits: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens = TokenizedTexts(batch["text"])
        parts = batch["parts"]
        rows = np.repeat(np.arange(len(parts)), parts.value_lengths())
        passages = extract_passages(tokens)
        candidate_keys = rows << 32 | parts.flatten().to_numpy()
        passages = passages.take(
            np.isin(passages.row << 32 | passages.part, candidate_keys)
        )
        shingles, offsets = tokens.sets_of(passages)
        bit_offsets = np.arange(len(offsets)) * bitmap_bits
        bit_positions = np.repeat(bit_offsets[:-1], np.diff(offsets)) + (
            shingles % bitmap_bits
        ).view(np.int64)
        bitmaps = np.packbits(np.bincount(bit_positions, minlength=bit_offsets[-1]) & 1)
        text_starts = tokens.text_starts[passages.row]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(passages.row),
                "part": passages.part.astype(np.int32),
                "start": tokens.starts[passages.first] - text_starts,
                "end": tokens.ends[passages.end - 1] - text_starts,
                "size": np.diff(offsets),
                "bitmap": to_binary_array(bitmaps, bit_offsets // 8),
                "shingles": to_binary_array(shingles, offsets),
            }
        )


def _assign_tiles(candidates: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Assign each passage to its log2 size band and any lower band that could contain a match."""
    size = col("size")
    min_match_size = greatest(floor(size * float(jaccard.threshold)), lit(1))
    bands = sequence(floor(log2(min_match_size)), floor(log2(size)))
    return candidates.withColumn("band", explode(bands)).select(
        xxhash64("group", "band").alias("tile"),
        "item",
        "size",
        coalesce("reach", size).alias("reach"),
        "centrality",
    )


def _with_pivots(workspace: Workspace, tiles: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Add each tile's pivot as ``leader``, and drop passages that cannot match within the tile."""
    pivots = tiles.groupBy("tile").agg(
        F.max(struct("centrality", "item")).alias("leader"),
        F.min("size").alias("smallest"),
        F.count("*").alias("members"),
    )
    can_match = jaccard.reached(col("reach"), col("size") + col("smallest"))
    eligible = tiles.join(workspace.store(pivots.filter("members > 1")), "tile").filter(
        can_match
    )
    return eligible.select("tile", "item", "size", "reach", "leader")


def _link_remaining_pairs(
    workspace: Workspace,
    tiles: DataFrame,
    shingle_sets: DataFrame,
    forest: DataFrame,
    jaccard: Jaccard,
) -> DataFrame:
    """Verify the top-ranked pairs first, raising the quota until it excludes no candidates.

    The cost of a pass is linear in the quota, and each edge found reduces the next pass's work.
    """
    quota = _FIRST_QUOTA
    checked_pairs = forest.limit(0).toDF("item", "partner")
    while True:
        members = workspace.store(
            components.with_root(tiles.drop("leader"), forest, "item", "root")
        )
        unresolved_tiles = workspace.store(_find_multi_component_tiles(members))
        candidate_pairs = workspace.store(
            members.join(unresolved_tiles, "tile")
            .join(shingle_sets.select("item", "bitmap"), "item")
            .select(
                inline(_assign_cells(quota)), "item", "root", "size", "reach", "bitmap"
            )
            .repartition("cell")
            .sortWithinPartitions("cell", "probes", "item")
            .mapInArrow(
                partial(_select_candidate_pairs, jaccard, quota),
                "item long, partner long, more boolean",
            )
            .groupBy("item", "partner")
            .agg(F.max("more").alias("more"))
        )
        if not candidate_pairs.isEmpty():
            pairs = candidate_pairs.drop("more").join(
                checked_pairs, ["item", "partner"], "anti"
            )
            forest = components.union_components(
                workspace,
                forest,
                _verify_pairs(workspace, pairs, shingle_sets, jaccard),
            )
        if (
            candidate_pairs.filter("more").isEmpty()
            and unresolved_tiles.filter(f"probe_blocks > {quota}").isEmpty()
        ):
            return forest
        quota = quota * _QUOTA_GROWTH_FACTOR
        checked_pairs = checked_pairs.union(candidate_pairs.drop("more"))


def _find_multi_component_tiles(members: DataFrame) -> DataFrame:
    """Return the tiles that span multiple components, with the root of the ``largest`` component.

    Passages outside that component are the probes. ``probe_blocks`` is the number of blocks needed
    for the probes, and ``blocks`` the number needed for all passages.
    """
    total = F.sum("count")
    largest = F.max(struct("count", "root"))
    return (
        members.groupBy("tile", "root")
        .count()
        .groupBy("tile")
        .agg(
            largest["root"].alias("largest"),
            ceil((total - largest["count"]) / _PASSAGES_PER_CELL).alias("probe_blocks"),
            ceil(total / _PASSAGES_PER_CELL).alias("blocks"),
        )
        .filter("probe_blocks > 0")
    )


def _assign_cells(quota: int) -> Column:
    """Assign a passage to cells, each of which cross joins a probe block with a target block.

    Members of a tile's largest component are only targets, so they are never compared with each
    other. If a tile has more probe blocks than ``quota``, each block is paired with only ``quota``
    consecutive blocks, wrapping around at the end.
    """
    blocks = col("blocks")
    item_hash = xxhash64("item")
    exceeds_quota = col("probe_blocks") > quota
    probe_blocks = when(exceeds_quota, blocks).otherwise(col("probe_blocks"))
    probe_idx = pmod(item_hash, probe_blocks)
    target_idx = pmod(item_hash, blocks)

    def build_cells(
        count: Column, cell_key: Callable[[Column], tuple], is_probe: bool
    ) -> Column:
        return transform(
            sequence(lit(0), when(exceeds_quota, quota).otherwise(count) - 1),
            lambda step: struct(
                xxhash64("tile", *cell_key(step)).alias("cell"),
                lit(is_probe).alias("probes"),
            ),
        )

    probe_cells = build_cells(
        blocks, lambda i: (probe_idx, pmod(probe_idx + i, blocks)), True
    )
    target_cells = build_cells(
        probe_blocks, lambda i: (pmod(target_idx - i, probe_blocks), target_idx), False
    )
    return when(col("root") == col("largest"), target_cells).otherwise(
        concat(probe_cells, target_cells)
    )


def _decode_bitmaps(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(as_bytes(column)), np.uint64).reshape(len(column), -1)


def _overlap_upper_bound(
    a: np.ndarray, b: np.ndarray, sum_of_sizes: np.ndarray
) -> np.ndarray:
    return (sum_of_sizes - np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)) // 2


def _iter_cell_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of every (probe, target) pair in each cell, in bounded-size chunks."""
    is_probe = batch["probes"].to_numpy(zero_copy_only=False)
    offsets = find_run_offsets(batch["cell"].to_numpy())
    probe_rows = np.flatnonzero(is_probe)
    cell_idx = np.searchsorted(offsets, probe_rows, side="right") - 1
    target_counts = np.add.reduceat(~is_probe, offsets[:-1], dtype=np.int64)[cell_idx]
    for start, end in pairwise(
        find_run_offsets(np.cumsum(target_counts) // _PAIRS_PER_STEP)
    ):
        counts = target_counts[start:end]
        yield np.repeat(probe_rows[start:end], counts), concat_ranges(
            offsets[cell_idx[start:end]], counts
        )


def _select_candidate_pairs(
    jaccard: Jaccard, quota: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top ``quota`` pairs that pass the filters; ``more`` flags truncation."""
    for batch in rebatch_by_key(batches, "cell"):
        item, root, size, max_overlap = (
            batch[c].to_numpy() for c in ("item", "root", "size", "reach")
        )
        bitmaps = _decode_bitmaps(batch["bitmap"])
        for a, b in _iter_cell_pairs(batch):
            eligible = jaccard.reached(
                np.minimum(max_overlap[a], max_overlap[b]), size[a] + size[b]
            )
            eligible &= root[a] != root[b]
            a, b = a[eligible], b[eligible]
            size_sums = size[a] + size[b]
            upper_bound = _overlap_upper_bound(bitmaps[a], bitmaps[b], size_sums)
            eligible = np.flatnonzero(jaccard.reached(upper_bound, size_sums))
            eligible = eligible[
                np.lexsort((-upper_bound[eligible] / size_sums[eligible], a[eligible]))
            ]
            offsets = find_run_offsets(a[eligible])
            selected_counts = np.minimum(np.diff(offsets), quota)
            selected_idx = eligible[concat_ranges(offsets[:-1], selected_counts)]
            a = item[a[selected_idx]]
            b = item[b[selected_idx]]
            has_more = np.repeat(np.diff(offsets) > quota, selected_counts)
            yield pa.record_batch(
                {
                    "item": np.maximum(a, b),
                    "partner": np.minimum(a, b),
                    "more": has_more,
                }
            )


def _verify_pairs(
    workspace: Workspace, pairs: DataFrame, shingle_sets: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return the (``item``, ``partner``) pairs whose exact similarity meets the threshold."""
    item_ids = pairs.select(explode(array("item", "partner")).alias("item")).distinct()
    shingle_sets = shingle_sets.join(
        broadcast_if_small(workspace.store(item_ids)), "item", "semi"
    )
    shingle_sets = shingle_sets.select("item", struct("size", "bitmap", "shingles"))
    return (
        pairs.join(shingle_sets.toDF("item", "a"), "item")
        .join(shingle_sets.toDF("partner", "b"), "partner")
        .mapInArrow(partial(_filter_by_jaccard, jaccard), "item long, partner long")
    )


def _filter_by_jaccard(
    jaccard: Jaccard, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch["a"], batch["b"]
        size_sums = a.field("size").to_numpy() + b.field("size").to_numpy()
        overlap = _overlap_upper_bound(
            _decode_bitmaps(a.field("bitmap")),
            _decode_bitmaps(b.field("bitmap")),
            size_sums,
        )
        left, right = a.field("shingles"), b.field("shingles")
        for i in np.flatnonzero(jaccard.reached(overlap, size_sums)).tolist():
            x, y = (
                np.frombuffer(side[i].as_buffer(), np.uint64) for side in (left, right)
            )
            overlap[i] = np.count_nonzero(y.take(y.searchsorted(x), mode="clip") == x)
        yield batch.select(["item", "partner"]).filter(
            jaccard.reached(overlap, size_sums)
        )
