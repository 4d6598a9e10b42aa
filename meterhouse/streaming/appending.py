"""Streaming appends and compaction for the cleaned trips table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from meterhouse.functions.clock import month_of
from meterhouse.functions.money import exact_sum, rounded
from meterhouse.operators.cleaning import clean
from meterhouse.schema import PICKUP, RAW_SCHEMA
from meterhouse.sources.datasets import create_local_df
from meterhouse.sources.partitioned import MAX_OPEN_FILES
from meterhouse.sources.versioned import TARGET_FILE_BYTES
from meterhouse.streaming.job import TableJob, is_batch_pending


class AppendedTrips(TableJob):
    """Append each micro-batch's cleaned trips as new files, partitioned by pickup month."""

    tables = {"trips": (RAW_SCHEMA, PICKUP)}

    def prepare(self, trips: DataFrame) -> DataFrame:
        return clean(trips)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table("trips")
        if is_batch_pending(table, batch_id):
            # Keeping one writer open per month lets a task skip the sort before writing.
            # Each streaming query has its own session, so this setting does not affect other jobs.
            batch_df.sparkSession.conf.set(
                "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
            )
            table.commit(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the cleaned trips committed so far."""
        return self.table("trips").read()

    def compact_and_describe(self, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact the table and return a monthly summary with file counts before and after."""
        table = self.table("trips")
        files_before = table.files_per_month()
        table.compact(file_bytes)
        file_counts_df = create_local_df(
            self.spark,
            [
                (month, files_before[month], files_after)
                for month, files_after in table.files_per_month().items()
            ],
            "month bigint, files_before bigint, files_after bigint",
        )
        return (
            self.read()
            .groupBy(table.month().alias("month"), month_of(PICKUP).alias("trip_month"))
            .agg(
                count("*").alias("row_count"),
                count_distinct("source_file").alias("source_files"),
                rounded(exact_sum("total_amount")).alias("total_revenue"),
            )
            .join(file_counts_df, "month")
            .drop("month")
        )
