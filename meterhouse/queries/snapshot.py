"""Shared query inputs, derived from the tables in a data folder."""

from datetime import date
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.ml.fare_model import train
from meterhouse.ml.store import ModelStore, StoredModel
from meterhouse.operators.cleaning import clean, filter_training_trips
from meterhouse.operators.conform import conform
from meterhouse.operators.inventory import list_source_files, source_file_in
from meterhouse.schema import FILE_SUFFIX
from meterhouse.sources import storage
from meterhouse.sources.datasets import read_table, read_trips, table_path
from meterhouse.sources.warehouse import RAW_TRIPS, ZONES, Warehouse

# Default as-of date of a snapshot, used unless a query is given another.
AS_OF = date(2025, 6, 15)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips that pass the quality rules."""
    return clean(read_trips(spark, data_dir))


def read_training_trips(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Read the clean trips that are eligible for the training table."""
    return filter_training_trips(clean_trips(spark, data_dir), as_of)


def read_landed_trips(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    """Read the named landing tables, conform them to the raw schema, and union them."""
    return reduce(
        DataFrame.union,
        (conform(read_table(spark, data_dir, name)) for name in table_names),
    )


def read_pending_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips from newly landed files whose names are not yet in the raw table."""
    is_loaded = source_file_in(list_source_files(read_trips(spark, data_dir)))
    landed = read_landed_trips(spark, data_dir, "landed_new")
    return landed.filter(col("source_file").endswith(FILE_SUFFIX) & ~is_loaded)


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse that mounts the folder's raw trips and zones without copying."""
    warehouse = Warehouse.scratch(spark)
    for table in (RAW_TRIPS, ZONES):
        warehouse.mount(table, table_path(data_dir, table.name))
    return warehouse


def get_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Return this application's model store for the trips, or an empty one if they have changed."""
    trips_path = table_path(data_dir, "trips")
    return _get_scratch_store(spark, trips_path, storage.fingerprint(spark, trips_path))


def load_or_train_model(spark: SparkSession, data_dir: str) -> StoredModel:
    """Load the fare model from the store, training and saving one first if none exists."""
    store = get_model_store(spark, data_dir)
    if not store.exists():
        store.save(train(read_training_trips(spark, data_dir)))
    return store.load()


@cache
def _get_scratch_store(spark: SparkSession, *_cache_key: str) -> ModelStore:
    return ModelStore(spark, storage.scratch_path(spark, "models"))
