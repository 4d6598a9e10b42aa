"""Word tokenization and hashed five-word shingles for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterhouse.llm.batches import (
    GOLDEN_GAMMA,
    as_bytes,
    counts_to_offsets,
    sliding_uint64,
    mix64,
    concat_ranges,
)

SHINGLE_WORDS = 5

_WORD_BYTE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


class Passages(NamedTuple):
    """Word ranges ``[first, end)``. ``row`` indexes the text and ``part`` the passage within it."""

    row: np.ndarray
    part: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def take(self, selector: np.ndarray) -> "Passages":
        """Return the passages selected by a boolean mask or an index array."""
        return Passages(*(column[selector] for column in self))


class TokenizedTexts:
    """A batch of texts, concatenated and tokenized into words, with A-Z lowercased.

    A word is a run of bytes other than ASCII whitespace. Text ``i`` starts at byte
    ``text_starts[i]`` of ``data`` and contains words ``[bounds[i], bounds[i + 1])``.
    ``shingles[j]`` is a 64-bit hash of the five words starting at ``j``, or fewer at a text's end.
    """

    def __init__(self, texts: pa.Array) -> None:
        values = as_bytes(texts)
        self.data = b"\n".join([b"", *values, b""]).lower()
        self.text_starts = counts_to_offsets([len(value) + 1 for value in values]) + 1
        in_word = np.frombuffer(self.data.translate(_WORD_BYTE_MASK), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.words_left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self)
        )
        self.shingles = self._shingle_hashes()

    def __len__(self) -> int:
        return len(self.starts)

    def whole_texts(self) -> Passages:
        """Return each text with at least one word as a single passage (part 0)."""
        rows = np.flatnonzero(np.diff(self.bounds))
        return Passages(
            rows, np.zeros_like(rows), self.bounds[rows], self.bounds[rows + 1]
        )

    def shingles_of(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles of all passages in text order, and each passage's offsets."""
        counts = np.maximum(passages.end - passages.first - SHINGLE_WORDS + 1, 1)
        return self.shingles[concat_ranges(passages.first, counts)], counts_to_offsets(
            counts
        )

    def sets_of(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`shingles_of`, but sort and deduplicate each passage's shingles."""
        shingles, offsets = self.shingles_of(passages)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1]] = True
        return shingles[is_first], counts_to_offsets(is_first)[offsets]

    def _word_hashes(self) -> np.ndarray:
        """Hash each word by summing the position-dependent hashes of its eight-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) // 8
        offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        bytes_left = np.repeat(lengths, chunk_counts) - offsets
        values = sliding_uint64(self.data)[
            np.repeat(self.starts, chunk_counts) + offsets
        ]
        values <<= (64 - 8 * np.minimum(bytes_left, 8)).view(np.uint64)
        values = mix64(values + bytes_left.view(np.uint64) * GOLDEN_GAMMA)
        return np.diff(
            np.cumsum(values)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
        )

    def _shingle_hashes(self) -> np.ndarray:
        hashes = np.concatenate(
            (self._word_hashes(), np.zeros(SHINGLE_WORDS, np.uint64))
        )
        shingles = np.zeros(len(self), np.uint64)
        for i in range(SHINGLE_WORDS):
            shingles = shingles * GOLDEN_GAMMA + hashes[i : i + len(self)] * (
                self.words_left > i
            )
        return mix64(shingles)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, leftmost on a tie.

    Identical windows select the same minimizer, and adjacent windows usually do (Schleimer,
    Wilkerson and Aiken, 2003, "Winnowing: local algorithms for document fingerprinting").
    """
    position_mask = np.uint64(2**32 - 1)
    packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    return (sliding_minimum(packed, window_size) & position_mask).view(np.int64)
