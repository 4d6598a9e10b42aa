"""Triggered ingestion: read the landing folder as a stream, load new files, and stop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substring_index

from meterhouse.functions.money import number
from meterhouse.plans.load import FileOutcome, LoadReport, load_files, build_load_report
from meterhouse.schema import FILE_SUFFIX, PICKUP
from meterhouse.sources.datasets import UNLIMITED_FILE_AGE
from meterhouse.sources.landing import list_trip_files
from meterhouse.sources.storage import FileEntry, qualify_path
from meterhouse.sources.warehouse import RAW_TRIPS, Warehouse

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_new_files(
    warehouse: Warehouse,
    landing_folder: str,
    checkpoint: str,
    files_per_batch: int = 100,
) -> LoadReport:
    """Load the files that landed since the last run, and report the outcome for each.

    The stream carries only file metadata, because each file must be read with its own schema. It
    emits each file once and skips zero-byte and hidden files, so the run ends by attempting any
    other pending files. A failed file is therefore reported on every run, and loaded once it has
    been repaired. As in the batch load, files in subfolders are ignored.
    """
    spark = warehouse.spark
    warehouse.setup()
    landing_files = list_trip_files(spark, landing_folder)
    folder = qualify_path(spark, landing_folder).rstrip("/")
    outcomes: list[FileOutcome] = []

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        top_level_df = batch_df.filter(col("path") == concat(lit(f"{folder}/"), "name"))
        outcomes.extend(
            load_files(warehouse, [FileEntry(*row) for row in top_level_df.collect()])
        )

    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .options(
            pathGlobFilter=f"*{FILE_SUFFIX}",
            # Without this, a subfolder named key=value would be inferred as a partition.
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        .load(landing_folder)
        .select(substring_index("path", "/", -1).alias("name"), "path", "length")
    )
    writer = file_stream.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start().awaitTermination()

    processed = warehouse.partitions(RAW_TRIPS) | {
        outcome.source_file for outcome in outcomes
    }
    outcomes += load_files(
        warehouse, [file for file in landing_files if file.name not in processed]
    )
    return build_load_report(warehouse, outcomes)


def summarize_files(trips: DataFrame) -> DataFrame:
    """Return the row count, first and last pickup, and total passengers for each source file."""
    return trips.groupBy("source_file").agg(
        count("*").alias("row_count"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        F.sum(number("passenger_count")).alias("passengers"),
    )
