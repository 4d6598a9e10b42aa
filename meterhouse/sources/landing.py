"""Readers for landed monthly Parquet files, handling schema drift and corrupt or unrelated files.

Spark cannot scan files with conflicting column types as one relation. Each file's footer is
therefore read first, files with the same schema are scanned together, and each scan is cast to the
raw schema. The driver handles only file names and schemas; trip rows stay on the executors.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode, when
from pyspark.sql.types import StructType

from meterhouse.concurrency import run_concurrently
from meterhouse.operators.conform import detect_column_drift, conform
from meterhouse.schema import FILE_SUFFIX, RAW_SCHEMA, TRIP_COLUMNS
from meterhouse.sources.datasets import create_empty_df, create_local_df
from meterhouse.sources.storage import (
    FileEntry,
    exists,
    list_folder,
    escape_glob,
    copy_to_scratch,
)

log = logging.getLogger(__name__)

SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Spark error conditions for unreadable files and failed type conversions.
_INPUT_ERROR_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|PARQUET_TYPE_|COLUMN_ALREADY_EXISTS"
    r"|DATATYPE_MISMATCH|CAST_|USER_RAISED_EXCEPTION)"
)

# Spark's readers skip files with these name prefixes, even when given an explicit path.
_HIDDEN_PREFIXES = ("_", ".")


@dataclass(frozen=True)
class LandedFile:
    """A landed file with its footer schema and, if it cannot be loaded, the rejection reason."""

    name: str
    path: str
    schema: StructType | None
    problem: str | None


def describe_error(error: Exception) -> str:
    """Return the root cause of a Spark error as a single line."""
    lines = str(error).strip().splitlines() or [type(error).__name__]
    causes = [
        line.removeprefix("Caused by: ")
        for line in lines
        if line.startswith("Caused by: ")
    ]
    return causes[-1] if causes else lines[0]


def is_input_error(error: Exception) -> bool:
    """Return whether a Spark error was caused by file content rather than the cluster or sink."""
    return bool(_INPUT_ERROR_PATTERN.search(str(error)))


def list_trip_files(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the ``.parquet`` files in ``folder`` non-recursively, including zero-byte files."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"No landing folder at {folder}")
    files = (entry for entry in list_folder(spark, folder) if not entry.is_folder)
    return sorted(
        (file for file in files if file.name.endswith(FILE_SUFFIX)),
        key=lambda f: f.name,
    )


def inspect_files(spark: SparkSession, files: Iterable[FileEntry]) -> list[LandedFile]:
    """Read the Parquet footers concurrently and check each for the required trip columns."""
    return run_concurrently(
        spark, (partial(_inspect_file, spark, file) for file in files), width=16
    )


def scan_files(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Read the given loadable files into the raw schema, tagging each row with its source file."""
    scans = [
        conform(_scan(spark, group), "source_file") for group in _group_by_schema(files)
    ]
    return (
        reduce(DataFrame.union, scans) if scans else create_empty_df(spark, RAW_SCHEMA)
    )


def scan_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, list[LandedFile]]:
    """Return the rows of all loadable files in the folder, and the list of rejected files."""
    files = inspect_files(spark, list_trip_files(spark, folder))
    rejected = [file for file in files if file.problem]
    for file in rejected:
        log.warning("Cannot read %s: %s", file.name, file.problem)
    return scan_files(spark, [file for file in files if not file.problem]), rejected


def detect_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per missing column, extra column or type change in each readable file."""
    files = inspect_files(spark, list_trip_files(spark, folder))
    drift = detect_column_drift(create_empty_df(spark, RAW_SCHEMA), "source_file")
    for group in _group_by_schema([file for file in files if file.schema is not None]):
        # Add a placeholder row of nulls per file so that files with no rows are also reported.
        names_df = create_local_df(
            spark, [(file.name,) for file in group], "source_file string"
        )
        df = _scan(spark, group).unionByName(names_df, allowMissingColumns=True)
        drift = drift.union(detect_column_drift(df, "source_file"))
    return drift


def _inspect_file(spark: SparkSession, file: FileEntry) -> LandedFile:
    if file.size == 0:
        return LandedFile(
            file.name, file.path, None, "unreadable: the file has no bytes"
        )
    path = (
        copy_to_scratch(spark, file.path)
        if file.name.startswith(_HIDDEN_PREFIXES)
        else file.path
    )
    try:
        schema = (
            spark.read.options(ignoreCorruptFiles=False)
            .parquet(escape_glob(path))
            .schema
        )
    except SPARK_ERRORS as error:
        if not is_input_error(error):
            raise
        return LandedFile(
            file.name, file.path, None, f"unreadable: {describe_error(error)}"
        )
    file_columns = {name.lower() for name in schema.names}
    missing_columns = [column for column in TRIP_COLUMNS if column not in file_columns]
    problem = (
        f"missing columns: {', '.join(missing_columns)}" if missing_columns else None
    )
    return LandedFile(file.name, path, schema, problem)


def _group_by_schema(files: Sequence[LandedFile]) -> Iterable[list[LandedFile]]:
    groups: dict[str, list[LandedFile]] = defaultdict(list)
    for file in files:
        groups[
            file.name if file.name.startswith(_HIDDEN_PREFIXES) else file.schema.json()
        ].append(file)
    return groups.values()


def _scan(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    # Regardless of session config, a corrupt file must fail rather than return partial data.
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    df = reader.schema(files[0].schema).parquet(
        *(escape_glob(file.path) for file in files)
    )
    name = files[0].name
    return df.withColumn(
        "source_file", lit(name) if name.startswith(_HIDDEN_PREFIXES) else _file_name()
    )


def _file_name() -> Column:
    """Return the input file's decoded base name. Spark percent-encodes it but keeps ``+`` as is."""
    encoded = col("_metadata.file_name")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)
