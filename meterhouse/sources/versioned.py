"""Parquet tables with atomic, exactly-once partial updates.

Plain Parquet has no MERGE, and overwriting a folder in place loses or duplicates rows if the job
fails midway. Instead, an update writes the changed monthly partitions to a new folder, then commits
a small manifest listing every partition's folders along with the job's progress. Readers only see
complete updates, and a restarted job can use the progress to check whether its last one committed.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from meterhouse.functions.clock import month_number
from meterhouse.sources import storage
from meterhouse.sources.datasets import create_empty_df
from meterhouse.sources.partitioned import write_partitioned

TARGET_FILE_BYTES = 256 * 2**20

_NULL_MONTH = 0

# Partition folders written by this process, keyed by table path. Only these may be deleted.
_written_here: dict[str, set[str]] = defaultdict(set)


class ManifestLog:
    """A folder of versioned JSON manifests, where the highest version is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its manifest. Version 0 has an empty manifest."""
        names = (entry.name for entry in storage.list_folder(self.spark, self.folder))
        version = max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )
        if version == 0:
            return 0, {}
        return version, json.loads(storage.read_bytes(self.spark, self._path(version)))

    def commit(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit a manifest. Fails if another writer has already committed that version."""
        storage.create_file(
            self.spark, self._path(version), json.dumps(manifest).encode()
        )

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return storage.exists(self.spark, self._path(version))

    def unused_folders(self, version: int, active_folders: Iterable[str]) -> list[str]:
        """List inactive folders written up to ``version`` in the log's sibling ``data`` folder."""
        active_folders = set(active_folders)
        return [
            part.path
            for update in storage.list_folder(
                self.spark, f"{self.folder.rpartition('/')[0]}/data"
            )
            if int(update.name.partition("-")[0]) <= version
            for part in storage.list_folder(self.spark, update.path)
            if part.is_folder
            and f"data/{update.name}/{part.name}" not in active_folders
        ]

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"


class VersionedTable:
    """A table under ``path``, partitioned by the calendar month of its ``time`` column.

    An instance sees the snapshot from when it was opened, plus its own commits. Without a ``time``
    column, the table has a single partition. Months are identified by their ``month_number``.
    If ``until`` names an end-time column, rows are still partitioned by start time, and ``reach``
    maps each partition to the latest end month among its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str | None = None,
        until: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.time = time
        self.until = until
        self._log = ManifestLog(spark, f"{self.path}/manifests")
        self.version, manifest = self._log.latest()
        self.progress = manifest.get("progress")
        self.reach: dict[int, int] = dict(manifest.get("reach", []))
        self._parts: list[tuple[int, str]] = [
            tuple(part) for part in manifest.get("parts", [])
        ]

    @property
    def months(self) -> set[int]:
        """The months that contain data."""
        return {month for month, _ in self._parts}

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or scan only the partitions in ``months``."""
        return self._scan(
            f for month, f in self._parts if months is None or month in months
        )

    def months_touched(self, df: DataFrame) -> set[int]:
        """Return the existing monthly partitions that rows in ``df`` belong to."""
        return set(self.rows_per_stored_month(df))

    def rows_per_stored_month(self, df: DataFrame) -> dict[int, int]:
        """Count the rows in ``df`` that belong to each existing monthly partition."""
        counts = df.groupBy(self.month()).count().collect() if self._parts else []
        stored_months = self.months
        return {month: count for month, count in counts if month in stored_months}

    def commit(
        self, df: DataFrame, progress: Any, replacing: Collection[int] = ()
    ) -> None:
        """Atomically drop the months in ``replacing``, append ``df``, and record ``progress``."""
        df = df.to(self.schema).withColumn("month_number", self.month())
        writer = df.hint("rebalance", "month_number").write.partitionBy("month_number")
        self._commit(writer.parquet, progress, replacing)

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> set[int]:
        """Compact the months that would fit into fewer files of ``file_bytes``, and return them.

        After the commit, superseded files written by this process are deleted, which invalidates
        previously read DataFrames. :meth:`unused_folders` lists those left by other processes.
        """
        sizes = defaultdict(list)
        for month, folder in self._parts:
            files = storage.list_folder(self.spark, f"{self.path}/{folder}")
            sizes[month] += [file.size for file in files]
        targets = {
            month: math.ceil(sum(files) / file_bytes) for month, files in sizes.items()
        }
        targets = {
            month: count
            for month, count in targets.items()
            if count < len(sizes[month])
        }
        if targets:
            write = partial(
                write_partitioned, self._dealt_into_files(targets), "month_number"
            )
            self._commit(write, self.progress, replacing=targets)
        for folder in _written_here[self.path] & set(self.unused_folders()):
            file_system, path = storage.hadoop_path(self.spark, folder)
            file_system.delete(path, True)
            _written_here[self.path].remove(folder)
        return set(targets)

    def files_per_month(self) -> dict[int, int]:
        """Count the data files in storage for each month, including superseded files."""
        file_counts = defaultdict(int)
        for update in storage.list_folder(self.spark, f"{self.path}/data"):
            for month, part in self._months_in(update.path):
                file_counts[month] += len(
                    list(storage.list_folder(self.spark, part.path))
                )
        return dict(file_counts)

    def unused_folders(self) -> list[str]:
        """List folders from superseded or aborted updates, which a retention job may delete."""
        return self._log.unused_folders(
            self.version, (folder for _, folder in self._parts)
        )

    def month(self) -> Column:
        """Return the partition key expression: the row's month index, or 0 without a timestamp."""
        if self.time is None:
            return lit(_NULL_MONTH)
        return coalesce(month_number(self.time), lit(_NULL_MONTH))

    def _dealt_into_files(self, file_counts: dict[int, int]) -> DataFrame:
        """Read the given months, repartitioned to write at most ``file_counts[month]`` files each.

        Each file gets its own task, which holds one row group at a time. Hash partitioning would
        assign several files to some tasks, and each open file buffers a row group.
        """

        def lookup_by_month(values: Iterable[int]) -> Column:
            entries = (
                lit(n).cast("long") for entry in zip(file_counts, values) for n in entry
            )
            return create_map(*entries)[col("month_number")]

        row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        file_offset = lookup_by_month(accumulate(file_counts.values(), initial=0))
        file_number = file_offset + pmod(
            row_hash, lookup_by_month(file_counts.values())
        )
        df = self.read(file_counts).withColumn("month_number", self.month())
        numbered_df = df.withColumn("file_number", file_number.cast("int"))
        return numbered_df.repartitionById(
            sum(file_counts.values()), "file_number"
        ).drop("file_number")

    def _commit(
        self, write: Callable[[str], None], progress: Any, replacing: Collection[int]
    ) -> None:
        folder = f"data/{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        write(f"{self.path}/{folder}")
        written_parts = self._months_in(f"{self.path}/{folder}")
        _written_here[self.path].update(part.path for _, part in written_parts)
        new_parts = [(month, f"{folder}/{part.name}") for month, part in written_parts]
        parts = [part for part in self._parts if part[0] not in replacing] + new_parts
        end_months = {
            month: end for month, end in self.reach.items() if month not in replacing
        }
        if self.until:
            by_month = self._scan(folder for _, folder in new_parts).groupBy(
                self.month()
            )
            for month, end in by_month.agg(F.max(month_number(self.until))).collect():
                end_months[month] = max(end, end_months.get(month, end))
        manifest = {
            "progress": progress,
            "parts": parts,
            "reach": list(end_months.items()),
        }
        self._log.commit(self.version + 1, manifest)
        self.version += 1
        self.progress, self._parts, self.reach = progress, parts, end_months

    def _months_in(self, folder: str) -> list[tuple[int, storage.FileEntry]]:
        return [
            (int(entry.name.partition("=")[2]), entry)
            for entry in storage.list_folder(self.spark, folder)
            if entry.name.startswith("month_number=")
        ]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [storage.escape_glob(f"{self.path}/{folder}") for folder in folders]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
