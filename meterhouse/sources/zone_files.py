"""Readers for the supported zone lookup formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, ltrim, posexplode, split

from meterhouse.operators.zones import parse_lookup_lines
from meterhouse.schema import ZONE_SCHEMA


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV with one line per zone as ``line_no`` (1-based) and ``line_text``."""
    text = ltrim("value", lit("\N{BYTE ORDER MARK}"))
    lines_df = spark.read.text(path, wholetext=True).select(
        posexplode(split(text, r"\r?\n"))
    )
    return lines_df.selectExpr("bigint(pos + 1) AS line_no", "col AS line_text")


def read_zone_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Read ``locationid`` and ``borough`` from a ``.csv`` file, Parquet path or catalog table."""
    if source.lower().endswith(".csv"):
        zones_df = parse_lookup_lines(read_lines(spark, source)).filter(
            isnull("reject_reason")
        )
    elif "/" in source or source.lower().endswith(".parquet"):
        zones_df = spark.read.parquet(source)
    else:
        zones_df = spark.table(source)
    return zones_df.select(
        *(col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_SCHEMA)
    )
