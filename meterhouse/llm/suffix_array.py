"""Find maximal repeats in one task's anchored segments using an enhanced suffix array.

The scan follows Abouelhoda, Kurtz and Ohlebusch (2004), "Replacing suffix trees with enhanced
suffix arrays". The array is sparse: it holds one suffix per segment, starting at its anchor.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Repeat(NamedTuple):
    """A substring common to ``segments``: ``left`` bytes before the anchor and ``right`` from it."""

    left: int
    right: int
    segments: list[int]


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8


def lcp_intervals(lcp: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the nodes of the LCP interval tree in post-order, as (depth, start rank, end rank).

    ``lcp[i]`` is the LCP length of the suffixes at ranks ``i`` and ``i + 1``. A node is a maximal
    range of ranks whose suffixes have an LCP of exactly ``depth`` bytes. The root is omitted.
    """
    stack = [(0, 0)]
    for rank, depth in enumerate([*lcp, 0]):
        start = rank
        while depth < stack[-1][0]:
            node_depth, start = stack.pop()
            yield node_depth, start, rank + 1
        if depth > stack[-1][0]:
            stack.append((depth, start))


def find_maximal_repeats(
    segments: Sequence[bytes],
    anchors: Sequence[int],
    anchor_length: int,
    min_length: int,
) -> Iterator[Repeat]:
    """Extend each repeated ``min_length``-byte substring around an anchor to its maximal repeat.

    A repeat lists all segments that contain it. It is maximal if it cannot be extended in either
    direction and still match in all of them; a segment boundary counts as a mismatch.
    """
    suffixes = [segment[anchor:] for segment, anchor in zip(segments, anchors)]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    suffixes = [suffixes[i] for i in order]
    reversed_prefixes = [segments[i][: anchors[i]][::-1] for i in order]
    lcp = [common_prefix_length(a, b) for a, b in pairwise(suffixes)]

    seen = set()
    for parent_depth, depth, start, end in _lcp_intervals_with_parent_depth(lcp):
        # This node's windows extend past the parent's depth; the left context supplies the rest.
        min_left = max(min_length - depth, 0)
        max_left = min_length - max(parent_depth + 1, anchor_length)
        if min_left > max_left:
            continue
        by_left_context = defaultdict(list)
        for rank in range(start, end):
            by_left_context[reversed_prefixes[rank][:min_left]].append(rank)
        for context, ranks in by_left_context.items():
            if len(context) < min_left or len(ranks) < 2:
                continue
            for left, member_ranks in _group_by_left_context(
                reversed_prefixes, ranks, max_left
            ):
                min_rank = min(member_ranks)
                right = common_prefix_length(
                    suffixes[min_rank], suffixes[max(member_ranks)]
                )
                if (min_rank, left, right) not in seen:
                    seen.add((min_rank, left, right))
                    yield Repeat(left, right, [order[rank] for rank in member_ranks])


def _lcp_intervals_with_parent_depth(
    lcp: Sequence[int],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each tuple from :func:`lcp_intervals`, prefixed with its parent's depth."""
    padded = [0, *lcp, 0]
    for depth, start, end in lcp_intervals(lcp):
        yield max(padded[start], padded[end]), depth, start, end


def _group_by_left_context(
    contexts: list[bytes], ranks: list[int], max_left: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the LCP length and ranks of each group distinguishable within ``max_left`` bytes."""
    ranks = sorted(ranks, key=contexts.__getitem__)
    # Add 1 to each LCP so that the root interval is included.
    lcp = [
        common_prefix_length(contexts[a], contexts[b]) + 1 for a, b in pairwise(ranks)
    ]
    for parent_depth, depth, start, end in _lcp_intervals_with_parent_depth(lcp):
        if parent_depth <= max_left:
            yield depth - 1, ranks[start:end]
