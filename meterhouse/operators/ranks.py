"""Exact ranks and quantiles of groups that are too large for one task.

Spark's ``percentile`` buffers a whole group in one task's memory, and a ranking window sorts it in
one task. This module first aggregates values into a histogram, then splits it into range buckets.
Each bucket is sorted independently, and only the bucket sizes are summed across the group.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

from meterhouse.functions.predicates import null_safe_join
from meterhouse.sources.storage import materialize

# Number of log-scale buckets per factor of e. Wide buckets are cheaper when sorting all of them;
# narrow buckets are cheaper when selecting only a few.
_WIDE_BANDS, _NARROW_BANDS = 4, 32

# Bucketing stays logarithmic down to this magnitude, so rates below 1 spread as evenly as amounts.
_BUCKET_SCALE = 1e-6

MEDIAN = Fraction(1, 2)


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count and rank the distinct values in each group. See :func:`with_ranks` for the output."""
    return with_ranks(
        df.groupBy(*keys, value_col).agg(count("*").alias("copies")), keys, value_col
    )


def rank_near_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, *quantiles: Fraction
) -> DataFrame:
    """Rank non-null values like :func:`rank_values`, but only in buckets containing ``quantiles``.

    Scans ``df`` twice but shuffles few rows, which is cheaper for high-cardinality values.
    """
    bucketed = df.withColumn("_band", _log_bucket(value_col, _NARROW_BANDS))
    bucket_sizes = bucketed.groupBy(*keys, "_band").agg(count("*").alias("_size"))
    # Discrete and interpolated quantiles both need only values less than two positions from p * n.
    bucket_filter = " OR ".join(
        f"{float(p)}D * group_size BETWEEN _lower - 1 AND _lower + _size + 1"
        for p in quantiles
    )
    buckets = materialize(
        _add_bucket_offsets(bucket_sizes, keys).filter(bucket_filter), "quantile-bands"
    )
    histogram = (
        null_safe_join(bucketed, buckets, ["_band", *keys])
        .groupBy("_band", *keys, "_lower", "group_size", value_col)
        .agg(count("*").alias("copies"))
    )
    running_count = F.sum("copies").over(
        Window.partitionBy("_band", *keys).orderBy(value_col)
    )
    count_below = col("_lower") + running_count - col("copies")
    return histogram.select(
        *keys, value_col, "copies", count_below.alias("below"), "group_size"
    )


def with_ranks(histogram: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank a histogram with one row per group and numeric ``value_col``, counted in ``copies``.

    Adds ``below``, the number of smaller values in the group, and ``group_size``. Rows with null
    values are retained but excluded from both counts.
    """
    weight = when(isnotnull(value_col), col("copies")).otherwise(0)
    bucketed = histogram.withColumns(
        {
            "_band": _log_bucket(value_col, _WIDE_BANDS),
            "_weight": weight,
            "_is_value": lit(True),
        }
    )
    # An offset row sorts first in each bucket and seeds its running sum with all lower buckets' weight.
    bucket_sizes = bucketed.groupBy(*keys, "_band").agg(F.sum("_weight").alias("_size"))
    offset_rows = _add_bucket_offsets(bucket_sizes, keys).selectExpr(
        *keys, "_band", "_lower AS _weight", "group_size", "false AS _is_value"
    )
    running_window = (
        Window.partitionBy("_band", *keys)
        .orderBy("_is_value", value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = bucketed.unionByName(offset_rows, allowMissingColumns=True).withColumns(
        {
            "below": F.sum("_weight").over(running_window) - col("_weight"),
            "group_size": F.max("group_size").over(running_window),
        }
    )
    return ranked.filter("_is_value").select(*histogram.columns, "below", "group_size")


def discrete_quantile(value_col: str, p: Fraction) -> Column:
    """Aggregate n ranked values to the nearest-rank quantile, at ascending position ceil(p * n)."""
    position = expr(
        f"(group_size * {p.numerator} + {p.denominator - 1}) div {p.denominator}"
    )
    return _value_at(value_col, position)


def interpolated_quantile(value_col: str, p: Fraction) -> Column:
    """Aggregate n ranked values to the linearly interpolated value at position 1 + p * (n - 1)."""
    scaled_index = f"(group_size - 1) * {p.numerator}"
    lower = _value_at(value_col, expr(f"{scaled_index} div {p.denominator} + 1"))
    upper = _value_at(
        value_col,
        expr(f"({scaled_index} + {p.denominator - 1}) div {p.denominator} + 1"),
    )
    return lower + (upper - lower) * expr(
        f"max({scaled_index} % {p.denominator}) / {p.denominator}"
    )


def _log_bucket(value_col: str, resolution: int) -> Column:
    return floor(
        signum(value_col) * log1p(F.abs(value_col) / _BUCKET_SCALE) * resolution
    )


def _add_bucket_offsets(bucket_sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_lower``, the number of values in lower buckets, and ``group_size``."""
    group_window = Window.partitionBy(*keys)
    offset = F.sum("_size").over(group_window.orderBy("_band")) - col("_size")
    return bucket_sizes.withColumns(
        {"_lower": offset, "group_size": F.sum("_size").over(group_window)}
    )


def _value_at(value_col: str, position: Column) -> Column:
    return F.max(when(col("below") < position, col(value_col)))
