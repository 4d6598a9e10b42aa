"""Conform source data to the raw schema and detect schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from meterhouse.schema import TRIP_SCHEMA

_DRIFT_FIELDS = "column_name string, drift string, found_type string, expected_type string, filled_rows bigint"


def conform(df: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Cast the 19 trip columns to their declared types and alias ``file_column`` as ``source_file``.

    Columns are matched by name, ignoring case and order, and extra columns are dropped. A value
    that the declared type cannot represent, such as zone 1.5, fails the job instead of being coerced.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = [
        f"{_checked_cast_sql(source_fields[field.name], field)} AS {field.name}"
        for field in TRIP_SCHEMA
    ]
    return df.selectExpr(*columns, f"{file_column} AS source_file")


def detect_column_drift(df: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Report missing, extra and retyped columns with non-null counts for files sharing a schema."""
    source_fields = {
        field.name.lower(): field for field in df.schema if field.name != file_column
    }
    expected_types = {
        field.name: field.dataType.simpleString() for field in TRIP_SCHEMA
    }
    differences = []
    for name in {**expected_types, **source_fields}:
        source_type = (
            source_fields[name].dataType.simpleString()
            if name in source_fields
            else None
        )
        if source_type == expected_types.get(name):
            continue
        drift = (
            "missing"
            if name not in source_fields
            else "retyped" if name in expected_types else "extra"
        )
        non_null_count = (
            count(_quote_identifier(source_fields[name].name))
            if name in source_fields
            else lit(0)
        )
        details = (name, drift, source_type, expected_types.get(name))
        differences.append(
            struct(*map(lit, details), non_null_count).cast(f"struct<{_DRIFT_FIELDS}>")
        )
    per_file = df.groupBy(col(file_column).alias("file_name")).agg(
        array(*differences).cast(f"array<struct<{_DRIFT_FIELDS}>>").alias("differences")
    )
    return per_file.select("file_name", inline("differences"))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _checked_cast_sql(source_field: StructField, target_field: StructField) -> str:
    column = _quote_identifier(source_field.name)
    source_type = source_field.dataType
    target_type = target_field.dataType
    if source_type == target_type:
        return column
    if isinstance(source_type, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        # Convert timestamps to UTC wall-clock time, regardless of the session time zone.
        return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({column}) * INTERVAL '0.000001' SECOND"
    cast_expr = f"try_cast({column} AS {target_type.simpleString()})"
    if isinstance(source_type, IntegralType) and isinstance(target_type, NumericType):
        return cast_expr
    is_valid_cast = f"{cast_expr} IS NOT NULL"
    if isinstance(source_type, FractionalType) and isinstance(target_type, LongType):
        is_valid_cast = f"{cast_expr} = {column}"
    error_expr = f"raise_error('{target_field.name} holds a value that is no {target_type.simpleString()}')"
    return f"if({column} IS NULL OR {is_valid_cast}, {cast_expr}, {error_expr})"
