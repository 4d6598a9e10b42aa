"""Build a globally sorted index of archived captures using an external merge sort.

Each task that reads archives sorts its captures into a run. The runs are range-partitioned into
partitions of bounded size, and one task per range merges its run segments with a loser tree.
Captures of the same URL can span partitions, so a hot key cannot overload a single task.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterhouse.llm import urls, warc
from meterhouse.llm.batches import concat_ranges, find_run_offsets
from meterhouse.llm.frames import Workspace, broadcast_if_small, get_shuffle_partitions
from meterhouse.llm.shipping import ship_package
from meterhouse.sources.datasets import create_local_df
from meterhouse.sources.storage import materialize

_SORT_COLUMNS = ("url_key", "fetched_at", "record_id")
_WORKING_COLUMNS = ("capture_no", "run", "rank", "before", "open_key", "open_count")
_ROWS_PER_BATCH = 10_000


def archive_and_index(
    pages_df: DataFrame, archive_dir: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Archive pages to a new directory, read them back, and return their capture histories.

    See :func:`meterhouse.llm.warc.write_archives` for the input schema and edge case handling.
    """
    warc.write_archives(pages_df, archive_dir, min_revisit_bytes)
    return build_capture_histories(
        warc.read_archives(pages_df.sparkSession, archive_dir, with_payload=False)
    )


def build_capture_histories(
    captures_df: DataFrame, captures_per_task: int = 100_000
) -> DataFrame:
    """Index the records from :func:`meterhouse.llm.warc.read_archives` by URL key and fetch time.

    Adds ``url_key``, ``position`` (0-based, global) and ``capture_no`` (1-based, per URL key).
    Timestamp ties are broken by record id, and duplicate records are numbered consecutively.
    Captures without a URL share the key ``-``. Empty input produces an empty index.

    The added columns overwrite any with the same names, so an existing index can be merged with
    new captures. Other columns are preserved, except ``payload`` and the temporary merge columns
    ``run``, ``rank``, ``before``, ``open_key`` and ``open_count``.
    """
    ship_package(captures_df.sparkSession)
    with Workspace(captures_df.sparkSession) as workspace:
        runs_df = workspace.store(
            captures_df.drop("payload", *_WORKING_COLUMNS)
            .withColumn("url_key", urls.sort_key(col("url")))
            .sortWithinPartitions(*_SORT_COLUMNS)
            .withColumns(
                {"run": spark_partition_id(), "rank": monotonically_increasing_id()}
            )
        )
        num_partitions = max(
            get_shuffle_partitions(runs_df), runs_df.count() // captures_per_task + 1
        )
        schema = StructType(runs_df.schema.fields.copy()).add("capture_no", "long")
        merged_df = runs_df.repartitionByRange(
            num_partitions, *_SORT_COLUMNS, "rank"
        ).mapInArrow(_merge_range, schema)
        merged_df = materialize(
            merged_df.withColumn("run", spark_partition_id()), "capture-index"
        )
    capture_offset = when(xxhash64("url_key") == col("open_key"), col("open_count"))
    return (
        merged_df.join(broadcast_if_small(_compute_range_offsets(merged_df)), "run")
        .withColumn("capture_no", col("capture_no") + coalesce(capture_offset, lit(0)))
        .withColumn("position", col("rank") + col("before"))
        .drop("run", "rank", "before", "open_key", "open_count")
    )


def loser_tree_merge(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Perform a k-way merge of sorted runs with one comparison per level of a tournament tree.

    Each internal node stores the loser of its match, so replacing the winner only replays matches
    on the path to the root (Knuth, "The Art of Computer Programming", volume 3, section 5.4.1).
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def sorts_before(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if sorts_before(b, a) else (a, b)
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + k) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the run segments in one key range and assign partition-local row numbers."""
    if not (batches := list(batches)):
        return
    # A shuffle does not guarantee row order, so restore the order of each run first.
    table = pa.Table.from_batches(batches).sort_by("rank")
    url_keys = table["url_key"].to_numpy()
    timestamps = table["fetched_at"].cast(pa.int64()).to_numpy().tolist()
    keys = list(
        zip(url_keys, timestamps, table["record_id"].to_numpy(), range(len(table)))
    )
    segments = [
        keys[start:end]
        for start, end in pairwise(find_run_offsets(table["run"].to_numpy()))
    ]
    order = np.array([key[-1] for key in loser_tree_merge(segments)], np.int64)
    capture_counts = np.diff(find_run_offsets(url_keys[order]))
    rank_index = table.schema.get_field_index("rank")
    table = table.take(order).set_column(
        rank_index, table.schema.field(rank_index), [np.arange(len(order))]
    )
    table = table.append_column(
        "capture_no", [concat_ranges(np.ones_like(capture_counts), capture_counts)]
    )
    yield from table.to_batches(_ROWS_PER_BATCH)


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Compute the per-range offsets that convert local row numbers to global ones.

    ``before`` is the row count of all preceding ranges. ``open_key`` and ``open_count`` are the
    hash and cumulative capture count of the previous range's last URL key.
    """
    range_stats_df = merged_df.groupBy("run").agg(
        count("*"), max_by(xxhash64("url_key"), "rank"), max_by("capture_no", "rank")
    )
    offsets = []
    row_offset = 0
    prev_key = 0
    prev_count = 0
    for partition_id, row_count, last_key, last_count in sorted(
        range_stats_df.collect()
    ):
        offsets.append((partition_id, row_offset, prev_key, prev_count))
        row_offset += row_count
        prev_key, prev_count = last_key, last_count + prev_count * (
            last_key == prev_key
        )
    schema = "run int, before long, open_key long, open_count long"
    return create_local_df(merged_df.sparkSession, offsets, schema)
