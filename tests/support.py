"""Test helpers for building small synthetic trip datasets and comparing results."""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from meterhouse.queries.sql import duckdb_sql
from meterhouse.schema import RAW_SCHEMA

NAN = float("nan")
RAW_ARROW_SCHEMA = to_arrow_schema(RAW_SCHEMA)

_COLUMN_ALIASES = {
    "origin": "pulocationid",
    "destination": "dolocationid",
    "passengers": "passenger_count",
    "miles": "trip_distance",
    "payment": "payment_type",
    "fare": "fare_amount",
    "tip": "tip_amount",
    "total": "total_amount",
    "file": "source_file",
}
_DUCKDB_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def parse_timestamp(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def trip(
    pickup: str | datetime | None = "2025-01-06 08:00", minutes: float = 10, **overrides
) -> dict:
    """Build a valid card-paid trip record, with ``overrides`` keyed by column name or alias."""
    pickup_time = parse_timestamp(pickup)
    defaults = dict.fromkeys(RAW_SCHEMA.names, 0.0) | {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time
        and pickup_time + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "source_file": "yellow_tripdata_2025-01.parquet",
    }
    resolved_overrides = {
        _COLUMN_ALIASES.get(name, name): value for name, value in overrides.items()
    }
    assert resolved_overrides.keys() <= defaults.keys()
    return defaults | resolved_overrides


def create_trips_arrow_table(trips: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(trips), RAW_ARROW_SCHEMA)


def create_trips_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_trips_arrow_table(trips), RAW_SCHEMA)


def write_trip_file(
    path: Path, trips: Iterable[dict], **type_overrides: pa.DataType
) -> None:
    """Write a raw monthly Parquet file without ``source_file``, applying any column type overrides."""
    table = create_trips_arrow_table(trips).drop_columns("source_file")
    schema = pa.schema(
        (field.name, type_overrides.get(field.name, field.type))
        for field in table.schema
    )
    pq.write_table(table.cast(schema), path)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the DataFrame as a multiset of rows, treating NaN values as equal."""
    return Counter(
        tuple("NaN" if v != v else v for v in row) for row in rows(df, *columns)
    )


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance=1e-9
) -> None:
    """Assert that rows match in any order, with floats within ``tolerance`` (far below one cent)."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row)
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def watch_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


def spy_on_partitioned_writes(monkeypatch) -> list[tuple[str, bool]]:
    """Record each subsequent partitioned write's partition column and whether any task must sort."""
    writes = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer: DataFrameWriter, column: str) -> DataFrameWriter:
        df = writer._df.withColumn("task", spark_partition_id())
        files_per_task = Counter(task for task, _ in set(rows(df, "task", column)))
        max_writers = df.sparkSession.conf.get(
            "spark.sql.maxConcurrentOutputFileWriters"
        )
        writes.append(
            (column, max(files_per_task.values(), default=0) >= int(max_writers))
        )
        return original_partition_by(writer, column)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    return writes


def run_reference_query(query_name: str, data_dir: str) -> pd.DataFrame:
    """Run the named query in DuckDB and return its rows as input for brute-force checks."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(duckdb_sql(query_name)).df()


def read_clean_trips(data_dir: str, *non_null_columns: str) -> pd.DataFrame:
    """Return the cleaned trips with no missing values in ``non_null_columns``."""
    return run_reference_query("cleaned_trips_rebuild", data_dir).dropna(
        subset=list(non_null_columns)
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = (
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        )
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(rows(df), expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
