"""Shared DataFrame helpers for the corpus operators. None of them starts a Python worker."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    max_by,
    struct,
    to_json,
    transform,
)

from meterhouse.sources import storage

MAX_BROADCAST_BYTES = 32 * 2**20

_SPREAD_BYTES_PER_CORE = 64 * 2**20

_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class Workspace:
    """Context manager that keeps intermediate tables in shared storage and deletes them on exit.

    A materialized table survives executor loss and gives the planner size statistics. It also lets
    adaptive query execution split skewed join keys, which it cannot do on top of an aggregation.
    Inside the context, Spark cleans up shuffle files after each write and sends small Arrow batches
    to Python workers. Neither setting affects results.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = storage.scratch_path(spark, "workspace")
        self._tables = 0

    def __enter__(self) -> "Workspace":
        self._usual = {key: self._spark.conf.get(key) for key in _WORKSPACE_SETTINGS}
        self._apply(_WORKSPACE_SETTINGS)
        return self

    def __exit__(self, *_) -> None:
        self._apply(self._usual)
        file_system, root = storage.hadoop_path(self._spark, self._root)
        file_system.delete(root, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` by writing it to Parquet and reading it back."""
        self._tables += 1
        path = f"{self._root}/{self._tables}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def _apply(self, settings: dict[str, str]) -> None:
        for key, value in settings.items():
            self._spark.conf.set(key, value)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(documents: DataFrame) -> DataFrame:
    """Repartition a small table across all cores if it has too few files to use most of them.

    A Parquet row group is read by a single task, however expensive its texts are to process. Large
    tables have enough row groups and are returned unchanged. The rows are the same either way.
    """
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    size = documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if (
        size <= num_cores * _SPREAD_BYTES_PER_CORE
        and 0 < 2 * len(documents.inputFiles()) < num_cores
    ):
        return documents.repartition(num_cores)
    return documents


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Add a broadcast hint if a materialized table is small enough. Otherwise its joins shuffle."""
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the maximum text. Null ids are all kept.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    counts = documents.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = storage.materialize(
        counts.filter("count > 1").select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return documents
    same_id = documents["doc_id"] == duplicate_ids["doc_id"]
    max_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    deduped = (
        documents.join(duplicate_ids, same_id, "semi")
        .groupBy("doc_id")
        .agg(max_row.alias("row"))
    )
    return documents.join(duplicate_ids, same_id, "anti").union(deduped.select("row.*"))


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the rows with a non-null id."""
    return documents.select(col("doc_id").cast("long"), "text").filter(
        "doc_id is not null"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda references it."""
    return transform(array(value), lambda x: body(x))[0]


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small table of literals, e.g. job parameters. ``schema`` is ``name: type, ...``."""
    structs = [struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(array(*structs).cast(f"array<struct<{schema}>>"))
    )
