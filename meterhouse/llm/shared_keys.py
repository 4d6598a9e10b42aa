"""Find the hashed keys shared between passages across the corpus, using one compact shuffle.

There are about as many keys as words, and most occur once. Keys are therefore shuffled in packed
binary blocks, at four bytes per key plus a bucket ID per block, and only shared keys produce rows.
Keys with the same bucket and bytes collide, which can add a false positive candidate but never
causes a false negative.

Keys that occur in exactly the same passages form a *group*, whose ID is the sum of those passages'
hashes. Passages that share a key within a chunk are pre-aggregated map-side into an *owner set*
(the ``crowd`` column), which emits the key once. This limits skew: even a key that occurs in a
third of the corpus adds only one entry per chunk to its bucket. A key's *owner* (the ``holder``
column) is either a single passage or an owner set.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from meterhouse.llm.batches import (
    as_bytes,
    to_binary_array,
    mix64,
    concat_ranges,
    find_run_offsets,
    slice_batches,
)
from meterhouse.llm.frames import Workspace, get_shuffle_partitions, spread
from meterhouse.llm.shingles import Passages, TokenizedTexts
from meterhouse.llm.shipping import ship_package

# Returns the passages of the texts, their concatenated keys, and the key count per passage.
KeyExtractor = Callable[[TokenizedTexts], tuple[Passages, np.ndarray, np.ndarray]]

_KEYS_PER_CHUNK = 2**19
_KEYS_PER_BUCKET = 2**20

_TOTAL, _MEMBER, _HELD_BY_PASSAGE, _HELD_BY_CROWD = range(4)

_RUN_DTYPE = np.dtype(
    [("holder", "i8"), ("part", "i4"), ("weight", "i4"), ("length", "i4")]
)
_FACT_DTYPE = np.dtype(
    [("kind", "i1"), ("holder", "i8"), ("part", "i4")]
    + [("group", "i8"), ("frequency", "i8"), ("n", "i8")]
)
_FACTS_SCHEMA = "kind byte, holder long, part int, group long, frequency long, n long"
_BLOCKS_SCHEMA = "bucket int, keys binary, runs binary, facts binary"


class SharedKeys(NamedTuple):
    """``groups`` has one row per passage and key group shared by two or more passages: ``doc_id``,
    ``part``, ``group``, ``frequency`` (passage count) and ``n`` (key count). ``totals``, if
    requested, has ``doc_id``, ``part`` and ``n_keys`` for every passage.
    """

    groups: DataFrame
    totals: DataFrame


def find_shared_keys(
    workspace: Workspace,
    texts: DataFrame,
    extract_keys: KeyExtractor,
    keys_per_byte: float,
    totals: bool = False,
) -> SharedKeys:
    """Count the shared keys in ``texts``, which must have a unique ``doc_id`` and a ``text`` column.

    ``keys_per_byte`` is an estimate used only to size the buckets.
    """
    ship_package(texts.sparkSession)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts)
    num_buckets = num_partitions * (
        1 + int(text_bytes * keys_per_byte) // (_KEYS_PER_BUCKET * num_partitions)
    )

    # Sorting makes the chunks deterministic, so a retried task emits the same owner sets.
    facts = workspace.store(
        spread(texts)
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_partition_keys, extract_keys, num_buckets, totals), _BLOCKS_SCHEMA
        )
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_bucket_keys, _FACTS_SCHEMA)
    )

    def select_facts(kind: int, *columns: str) -> DataFrame:
        return facts.filter(col("kind") == kind).selectExpr(*columns)

    members = select_facts(_MEMBER, "holder as doc_id", "part", "group as crowd")
    owner_sets = select_facts(
        _HELD_BY_CROWD, "holder as crowd", "group", "frequency", "n"
    )
    owner_sets = owner_sets.groupBy("crowd", "group", "frequency").agg(
        F.sum("n").alias("n")
    )
    groups = (
        select_facts(
            _HELD_BY_PASSAGE, "holder as doc_id", "part", "group", "frequency", "n"
        )
        .unionByName(members.join(owner_sets, "crowd").drop("crowd"))
        .groupBy("doc_id", "part", "group", "frequency")
        .agg(F.sum("n").alias("n"))
    )
    return SharedKeys(
        groups, select_facts(_TOTAL, "holder as doc_id", "part", "n as n_keys")
    )


def _build_records(
    dtype: np.dtype, count: int, **columns: np.ndarray | int
) -> np.ndarray:
    records = np.zeros(count, dtype)
    for name, values in columns.items():
        records[name] = values
    return records


def _hash_passage_ids(doc_ids: np.ndarray, parts: np.ndarray) -> np.ndarray:
    return mix64(mix64(doc_ids) + parts.astype(np.uint64)).view(np.int64)


def _iter_key_chunks(
    extract_keys: KeyExtractor, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Yield the document IDs, parts, key counts and keys of passages in bounded-size chunks."""
    pending, num_keys = [], 0
    for batch in slice_batches(batches):
        passages, keys, counts = extract_keys(TokenizedTexts(batch["text"]))
        pending.append(
            (batch["doc_id"].to_numpy()[passages.row], passages.part, counts, keys)
        )
        num_keys += len(keys)
        if num_keys >= _KEYS_PER_CHUNK:
            yield [np.concatenate(column) for column in zip(*pending)]
            pending, num_keys = [], 0
    if num_keys:
        yield [np.concatenate(column) for column in zip(*pending)]


def _partition_keys(
    extract_keys: KeyExtractor,
    num_buckets: int,
    totals: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for doc_ids, parts, counts, keys in _iter_key_chunks(extract_keys, batches):
        passages = _build_records(
            _RUN_DTYPE, len(counts), holder=doc_ids, part=parts, weight=1
        )
        keys, owner_idx, owners, facts = _group_keys_by_owners(passages, counts, keys)
        if totals:
            total_facts = _build_records(
                _FACT_DTYPE,
                len(counts),
                kind=_TOTAL,
                holder=doc_ids,
                part=parts,
                n=counts,
            )
            facts = np.concatenate((facts, total_facts))
        yield _pack_bucket_blocks(keys, owner_idx, owners, facts, num_buckets)


def _group_keys_by_owners(
    passages: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> tuple:
    """Return the distinct keys, each key's owner index, the owners and the owner set members."""
    order = np.argsort(keys)
    keys = keys[order]
    passage_idx = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[order]
    offsets = find_run_offsets(keys)
    starts, weights = offsets[:-1], np.diff(offsets)
    shared_idx = np.flatnonzero(weights > 1)
    hash_sums = np.add.reduceat(
        _hash_passage_ids(passages["holder"], passages["part"])[passage_idx], starts
    )
    set_ids, first_idx, set_idx = np.unique(
        hash_sums[shared_idx], return_index=True, return_inverse=True
    )
    set_sizes = weights[shared_idx[first_idx]]
    member_passages = passages[
        passage_idx[concat_ranges(starts[shared_idx[first_idx]], set_sizes)]
    ]
    members = _build_records(
        _FACT_DTYPE,
        len(member_passages),
        kind=_MEMBER,
        group=np.repeat(set_ids, set_sizes),
    )
    members[["holder", "part"]] = member_passages[["holder", "part"]]

    owners = np.concatenate(
        (
            passages,
            _build_records(_RUN_DTYPE, len(set_ids), holder=set_ids, weight=set_sizes),
        )
    )
    owner_idx = passage_idx[starts]
    owner_idx[shared_idx] = len(passages) + set_idx
    return keys[starts], owner_idx, owners, members


def _pack_bucket_blocks(
    keys: np.ndarray,
    owner_idx: np.ndarray,
    owners: np.ndarray,
    facts: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Pack keys into one row per bucket, grouped by owner, and split the facts across the rows."""
    sort_keys = ((keys >> 32) * num_buckets >> 32).view(np.int64) << 32 | owner_idx
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    key_offsets = find_run_offsets(sort_keys)
    sort_keys = sort_keys[key_offsets[:-1]]
    runs = owners[sort_keys & 2**32 - 1]
    runs["length"] = np.diff(key_offsets)
    bucket_offsets = find_run_offsets(sort_keys >> 32)
    return pa.record_batch(
        {
            "bucket": (sort_keys[bucket_offsets[:-1]] >> 32).astype(np.int32),
            "keys": to_binary_array(
                keys.astype(np.uint32)[order], key_offsets[bucket_offsets]
            ),
            "runs": to_binary_array(runs, bucket_offsets),
            "facts": to_binary_array(
                facts,
                np.arange(len(bucket_offsets))
                * len(facts)
                // (len(bucket_offsets) - 1),
            ),
        }
    )


def _count_bucket_keys(blocks: pa.Table) -> pa.Table:
    """Count one bucket's keys and emit the group and frequency for each owner of a shared key."""
    keys, runs, passthrough_facts = (
        np.frombuffer(b"".join(as_bytes(blocks[name])), dtype)
        for name, dtype in (
            ("keys", np.uint32),
            ("runs", _RUN_DTYPE),
            ("facts", _FACT_DTYPE),
        )
    )
    entries = keys.astype(np.int64) << 32 | np.repeat(
        np.arange(len(runs)), runs["length"]
    )
    entries.sort()
    run_idx = entries & 2**32 - 1
    offsets = find_run_offsets(entries >> 32)
    frequency = np.add.reduceat(runs["weight"][run_idx], offsets[:-1], dtype=np.int64)

    shared_idx = np.flatnonzero(frequency > 1)
    owner_counts = np.diff(offsets)[shared_idx]
    run_idx = run_idx[concat_ranges(offsets[shared_idx], owner_counts)]
    is_owner_set = runs["weight"] > 1
    owner_hashes = np.where(
        is_owner_set, runs["holder"], _hash_passage_ids(runs["holder"], runs["part"])
    )
    group_ids = np.repeat(
        np.add.reduceat(owner_hashes[run_idx], np.cumsum(owner_counts) - owner_counts),
        owner_counts,
    )
    order = np.lexsort((group_ids, run_idx))
    group_offsets = find_run_offsets(run_idx[order], group_ids[order])
    first_idx = order[group_offsets[:-1]]
    group_facts = _build_records(
        _FACT_DTYPE,
        len(first_idx),
        kind=np.where(
            is_owner_set[run_idx[first_idx]], _HELD_BY_CROWD, _HELD_BY_PASSAGE
        ),
        holder=runs["holder"][run_idx[first_idx]],
        part=runs["part"][run_idx[first_idx]],
        group=group_ids[first_idx],
        frequency=np.repeat(frequency[shared_idx], owner_counts)[first_idx],
        n=np.diff(group_offsets),
    )
    return pa.table(
        {
            name: np.concatenate((group_facts[name], passthrough_facts[name]))
            for name in _FACT_DTYPE.names
        }
    )
