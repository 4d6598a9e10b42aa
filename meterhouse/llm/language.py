"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are interleaved, with
one bit per language in each slot, so probing an n-gram's slots and AND-ing them yields a bitmask of
the languages that contain it. The prediction is the language with the highest hit rate over the
text, after correcting for its filter's false positive rate.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from meterhouse.llm.batches import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    as_bytes,
    counts_to_offsets,
    mix64,
    slice_batches,
)
from meterhouse.llm.frames import spread
from meterhouse.llm.shipping import ship_package
from meterhouse.sources.datasets import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_ORDERS = (3, 4)
_SLOT_BITS = 20
_NUM_PROBES = 3
_WORD_BOUNDARY = ord(" ")
_TRAINING_SLICE_BYTES = 2**20

# A language's filter includes an n-gram if its relative frequency in that language is at least a
# quarter of the maximum across all languages.
_CHARACTERISTIC_THRESHOLD = 0.25


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: ``languages[i]`` uses bit ``i % 8`` of ``planes[i // 8, slot]``.

    Languages are sorted by descending frequency, which breaks ties. Each plane takes 1 MiB.
    """

    languages: tuple[str, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's filter."""
        fill_ratios = [
            np.mean(self.planes[i // 8] >> i % 8 & 1)
            for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** _NUM_PROBES

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bitmask of matching languages for each plane and n-gram."""
        masks = np.full((len(self.planes), len(ngrams)), 0xFF, np.uint8)
        for probe in range(_NUM_PROBES):
            slots = (ngrams >> probe * _SLOT_BITS & 2**_SLOT_BITS - 1).view(np.int64)
            masks &= self.planes.take(slots, axis=1)
        return masks


def train_filters(
    labelled_df: DataFrame, texts_per_language: int = 5000
) -> LanguageFilters:
    """Build the filters from ``text`` and ``lang``. Rows with a null in either are ignored.

    A language with more than ``texts_per_language`` rows is downsampled to about that many, using a
    hash of the text. Duplicate texts are counted once.
    """
    ship_package(labelled_df.sparkSession)
    labelled_df = labelled_df.select("lang", "text").filter(col("lang").isNotNull())
    lang_counts = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    lang_counts = lang_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    sample_fractions = create_local_df(
        labelled_df.sparkSession,
        [
            (lang, bit, texts_per_language / n)
            for bit, (lang, n) in enumerate(lang_counts)
        ],
        "lang string, bit int, share double",
    )
    ngram_counts = (
        labelled_df.join(broadcast(sample_fractions), "lang")
        .filter(pmod(xxhash64("text"), lit(2**40)) < col("share") * 2**40)
        .select("bit", "text")
        .distinct()
        .mapInArrow(_count_ngrams, "bit int, gram long, n long")
        .groupBy("bit", "gram")
        .agg(F.sum("n").alias("n"))
    )
    planes = np.zeros((-(-len(lang_counts) // 8), 2**_SLOT_BITS), np.uint8)
    slots = _compute_filter_slots(ngram_counts).toArrow()
    planes[slots["plane"].to_numpy(), slots["slot"].to_numpy()] = slots[
        "mask"
    ].to_numpy()
    return LanguageFilters(tuple(lang for lang, _ in lang_counts), planes)


def identify_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, based only on its full ``text``.

    The score is the estimated fraction of the text's n-grams that belong to the language. A text
    that is null or has no letters gets ``und`` with score 0, as does every text if the filters have
    no languages. Ties go to the language with more training rows. Existing columns with these two
    names are overwritten; all rows, including duplicates, and all other columns are preserved.
    """
    ship_package(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (filters, filters.false_positive_rates())
    )

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        return pa.concat_arrays(
            [
                _predict_languages(chunk["text"], *broadcast_model.value)
                for chunk in slice_batches([batch])
            ]
        )

    prediction = predict("text")
    return spread(documents).withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def _compute_filter_slots(ngram_counts: DataFrame) -> DataFrame:
    """Compute the filter bitmasks: at most one row per plane and slot, for any corpus size."""
    totals = ngram_counts.groupBy("bit").agg(F.sum("n").alias("total"))
    rate = col("n") / col("total")
    slots = [
        shiftrightunsigned("gram", probe * _SLOT_BITS).bitwiseAND(2**_SLOT_BITS - 1)
        for probe in range(_NUM_PROBES)
    ]
    return (
        ngram_counts.join(broadcast(totals), "bit")
        .withColumn("best_rate", F.max(rate).over(Window.partitionBy("gram")))
        .filter(rate >= _CHARACTERISTIC_THRESHOLD * col("best_rate"))
        .withColumn("slot", explode(array(*slots).cast("array<int>")))
        .groupBy(expr("cast(bit div 8 as tinyint)").alias("plane"), "slot")
        .agg(expr("cast(bit_or(shiftleft(1, bit % 8)) as smallint)").alias("mask"))
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch["bit"].to_numpy()
        for bit in np.unique(bits):
            for chunk in slice_batches(
                [batch.filter(bits == bit)], _TRAINING_SLICE_BYTES
            ):
                for ngrams, _ in _hash_ngrams(chunk["text"], 2 * _TRAINING_SLICE_BYTES):
                    ngrams, n = np.unique(ngrams.view(np.int64), return_counts=True)
                    yield pa.record_batch(
                        {"bit": np.full(len(n), bit), "gram": ngrams, "n": n}
                    )


def _predict_languages(
    texts: pa.Array, filters: LanguageFilters, fp_rates: np.ndarray
) -> pa.StructArray:
    hits = np.zeros((len(texts), len(filters.languages)))
    totals = np.zeros((len(texts), 1))
    for ngrams, offsets in _hash_ngrams(texts, 2 * SLICE_BYTES):
        counts = np.diff(offsets)
        totals[:, 0] += counts
        masks = filters.masks(ngrams)
        nonempty_rows = np.flatnonzero(counts)
        for i in range(len(filters.languages)):
            bits = masks[i // 8] >> i % 8 & 1
            hits[nonempty_rows, i] += np.add.reduceat(
                bits, offsets[nonempty_rows], dtype=np.int32
            )

    # Correct the observed hit rates for each filter's known false positive rate.
    hit_rates = (hits / np.maximum(totals, 1) - fp_rates) / np.maximum(
        1 - fp_rates, 1e-9
    )
    scorable_rows = np.flatnonzero(totals[:, 0] * len(filters.languages))
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if len(scorable_rows):
        hit_rates = hit_rates[scorable_rows].clip(0, 1)
        labels[scorable_rows] = np.array(filters.languages, object)[
            hit_rates.argmax(axis=1)
        ]
        scores[scorable_rows] = hit_rates.max(axis=1)
    columns = [pa.array(labels, pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _hash_ngrams(
    texts: pa.Array, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and each text's offsets into them, ``chunk_size`` positions at a time.

    An n-gram consists of lowercase letters; its first and last characters may be word boundaries.
    """
    padded = [f" {text.decode(errors='replace')} " for text in as_bytes(texts)]
    offsets = counts_to_offsets([len(text) for text in padded])
    joined = "".join(padded)
    for start in range(0, len(joined), chunk_size):
        chunk = joined[start : start + chunk_size + max(_ORDERS) - 1]
        codes = _build_case_fold_table().take(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        )
        is_letter = codes != _WORD_BOUNDARY
        hashes = codes[:-1] * GOLDEN_GAMMA + codes[1:]
        is_valid = np.ones(len(codes) - 1, bool)
        for order in range(3, max(_ORDERS) + 1):
            hashes = hashes[:-1] * GOLDEN_GAMMA + codes[order - 1 :]
            is_valid = is_valid[:-1] & is_letter[order - 2 : -1]
            if order in _ORDERS:
                positions = np.flatnonzero(is_valid[:chunk_size])
                yield mix64(hashes[positions]), np.searchsorted(
                    positions, offsets - start
                )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, _WORD_BOUNDARY, np.uint32)
    letters = list(filter(str.isalpha, map(chr, range(len(table)))))
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table
