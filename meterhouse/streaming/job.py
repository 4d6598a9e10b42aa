"""Base classes for streaming jobs: storage layout, checkpointing and query execution."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from meterhouse.sources import storage
from meterhouse.sources.datasets import create_empty_df
from meterhouse.sources.versioned import TARGET_FILE_BYTES, VersionedTable


class StreamJob(ABC):
    """A job that stores its checkpoints and tables in ``folder`` and resumes from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def writers(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's writers for a stream of raw trips, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last completed micro-batch."""

    def start(self, trips: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="5 minutes"``."""
        entry_names = {
            entry.name for entry in storage.list_folder(self.spark, self.folder)
        }
        if entry_names and "checkpoints" not in entry_names:
            # Batch IDs would restart from 0, so new batches would be skipped as replays.
            raise FileNotFoundError(
                f"{self.folder} is not empty, but has no checkpoints"
            )
        storage.create_folder(self.spark, f"{self.folder}/checkpoints")
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(trips).items()
        ]

    def catch_up(self, trips: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        queries = self.start(trips, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer for Spark's Parquet sink, whose log guarantees exactly-once output."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def _appended(self, name: str, schema: StructType) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not storage.exists(self.spark, path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)


class TableJob(StreamJob):
    """A job that applies each micro-batch to versioned tables.

    Spark replays a batch if the job stopped before completing it. To keep writes idempotent, each
    table records its last committed batch ID and replays are skipped.
    """

    # Table name -> schema and time columns, passed as arguments to VersionedTable.
    tables: ClassVar[dict[str, tuple]]
    output_mode = "append"

    @abstractmethod
    def prepare(self, trips: DataFrame) -> DataFrame:
        """Transform the stream, where filters and column pruning are pushed down to the scan."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the tables."""

    def writers(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.prepare(trips).writeStream.outputMode(self.output_mode)
        return {"batches": writer.foreachBatch(self.apply_batch)}

    def table(self, name: str) -> VersionedTable:
        """Open one of the job's tables at its latest commit."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", *self.tables[name])

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files in all tables. Call between runs; the job resumes unaffected."""
        for name in self.tables:
            self.table(name).compact(file_bytes)


def is_batch_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether this batch has not yet been committed to the table."""
    return table.progress is None or table.progress < batch_id
