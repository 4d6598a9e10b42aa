"""Partitioned Parquet writes that use concurrent output writers to avoid a sort.

By default, each task sorts all its rows by the partition column before writing, and buffers them
decoded, at about ten times their Parquet size. Here each task keeps one file open per partition
value instead, and buffers only the encoded row group of each file.
"""

import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

# A task that reaches this many partition values falls back to sorting its remaining rows. With
# Spark's default split sizes, no scan task reads more files than this.
MAX_OPEN_FILES = 32


def write_partitioned(
    rows: DataFrame, column: str, path: str, **options: str | int
) -> None:
    """Write ``rows`` as Parquet to a new folder, partitioned by ``column``.

    The concurrent writer limit can only be set per session, so the write runs in a separate session
    with a copy of the caller's config. This leaves jobs on the caller's other threads unaffected.
    """
    spark = rows.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    session = _get_session_with_conf(
        spark, frozenset((spark.conf.getAll | writer_conf).items())
    )
    rows.createGlobalTempView(view)
    try:
        view_df = session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
        view_df.write.options(**options).partitionBy(column).parquet(path)
    finally:
        spark.catalog.dropGlobalTempView(view)


def repartition_for_write(rows: DataFrame, column: str) -> DataFrame:
    """Repartition ``rows`` if needed so that :func:`write_partitioned` does little or no sorting.

    Scans ``column`` once to check whether any task would reach the open file limit. Only then are
    the rows shuffled, into partitions of Spark's advisory size. The input may be in any order.
    """
    task_values = rows.select(spark_partition_id().alias("_task"), column).distinct()
    tasks_at_limit = (
        task_values.groupBy("_task").count().filter(col("count") >= MAX_OPEN_FILES)
    )
    return rows if tasks_at_limit.isEmpty() else rows.hint("rebalance", column)


@lru_cache(maxsize=8)
def _get_session_with_conf(
    spark: SparkSession, conf: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a separate session with ``conf``. Cached, as executors recompile code per session."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key in initial_conf.keys() - dict(conf).keys():
        session.conf.unset(key)
    for key, value in conf - initial_conf.items():
        session.conf.set(key, value)
    return session
