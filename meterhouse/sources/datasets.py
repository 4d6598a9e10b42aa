"""Readers for a data folder, which holds each input table as ``NAME.parquet`` (file or folder)."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.schema import RAW_SCHEMA, ZONE_SCHEMA
from meterhouse.sources import storage

MAX_BYTES_PER_BATCH = 256 * 2**30

# By default, the file stream source ignores files over a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "trips"))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps zone IDs to boroughs."""
    return spark.read.schema(ZONE_SCHEMA).parquet(table_path(data_dir, "taxi_zone"))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType = RAW_SCHEMA,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that appear in a folder, or a single file.

    Any backlog is processed in size-limited micro-batches, and no file is skipped due to its age.
    """
    if storage.is_file(spark, path):
        # The file source accepts only folders and globs, so match the single file with a glob.
        folder, _, name = storage.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{storage.escape_glob(name)}}}"
    options = {
        "maxBytesPerTrigger": max_bytes_per_batch,
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
    return spark.readStream.options(**options).schema(schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side summary rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), struct.names), struct
    )
