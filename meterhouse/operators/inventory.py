"""Track which monthly files are expected, landed in the object store, and loaded."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    format_string,
    isnull,
    lit,
    make_date,
    regexp_extract,
    substring_index,
    when,
)

from meterhouse.functions.predicates import all_not_null
from meterhouse.schema import FILE_PREFIX, FILE_SUFFIX

# First year of the trip history, and the object store prefix for monthly files.
FIRST_YEAR = 2020
LANDING_PREFIX = "dataset/trips/"

_MONTHLY_FILE_PATTERN = (
    rf"\A{FILE_PREFIX}([0-9]{{4}}-(?:0[1-9]|1[0-2])){re.escape(FILE_SUFFIX)}\z"
)


def parse_file_month(file_column: str) -> Column:
    """Parse the month's start date from a monthly file name; null if the name does not match."""
    return regexp_extract(file_column, _MONTHLY_FILE_PATTERN, 1).try_cast("date")


def source_file_in(names: Collection[str | None]) -> Column:
    """Build a null-safe predicate that checks whether ``source_file`` is in ``names``.

    Both the predicate and its negation allow partition pruning on a table partitioned by file.
    """
    source_file = col("source_file")
    matches_name = source_file.isNotNull() & source_file.isin(
        [name for name in names if name is not None]
    )
    return matches_name | source_file.isNull() if None in names else matches_name


def list_source_files(trips: DataFrame) -> list[str | None]:
    """Collect the distinct source file names. The result grows with file count, not row count."""
    return [name for (name,) in trips.select("source_file").distinct().collect()]


def generate_expected_files(
    spark: SparkSession, first_year: int = FIRST_YEAR, as_of: date | None = None
) -> DataFrame:
    """List one file per month from January of ``first_year`` to December of the as-of year."""
    months = spark.range(
        first_year * 12, ((as_of or date.today()).year + 1) * 12, numPartitions=1
    )
    year = expr("int(id div 12)")
    month = expr("int(id % 12) + 1")
    return months.select(
        format_string(f"{FILE_PREFIX}%04d-%02d{FILE_SUFFIX}", year, month).alias(
            "file_name"
        ),
        make_date(year, month, lit(1)).alias("file_month"),
    )


def find_missing_files(
    objects: DataFrame,
    first_year: int = FIRST_YEAR,
    as_of: date | None = None,
    prefix: str = LANDING_PREFIX,
) -> DataFrame:
    """Return expected files with no matching ``object_path`` directly under ``prefix``."""
    landed = objects.filter(col("object_path").startswith(prefix))
    path_matches = col("object_path") == concat(lit(prefix), "file_name")
    expected = generate_expected_files(objects.sparkSession, first_year, as_of)
    return expected.join(landed, path_matches, "left_anti").orderBy("file_month")


def count_rows_by_file(trips: DataFrame) -> DataFrame:
    """Count the rows in the raw table per source file."""
    trips_with_file = trips.filter(all_not_null("source_file"))
    return trips_with_file.groupBy(col("source_file").alias("file_name")).agg(
        count("*").alias("raw_rows")
    )


def get_file_states(
    objects: DataFrame, trips: DataFrame, prefix: str = LANDING_PREFIX
) -> DataFrame:
    """Label files ``pending`` (landed only), ``loaded`` (both) or ``removed`` (loaded only)."""
    path = col("object_path")
    landed = (
        objects.filter(path.startswith(prefix) & path.endswith(FILE_SUFFIX))
        .groupBy(substring_index(path, "/", -1).alias("file_name"))
        .agg(
            count("*").alias("object_count"), F.max("landed_at").alias("last_landed_at")
        )
    )
    state = (
        when(isnull("raw_rows"), "pending")
        .when(isnull("object_count"), "removed")
        .otherwise("loaded")
    )
    return (
        landed.join(count_rows_by_file(trips), "file_name", "full")
        .select(
            "file_name",
            state.alias("state"),
            "object_count",
            "raw_rows",
            "last_landed_at",
        )
        .fillna(0, ["object_count", "raw_rows"])
    )
