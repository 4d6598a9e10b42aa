"""Poisson and binomial CDF tables, computed as cumulative sums in SQL.

Each table spans twelve standard deviations on either side of the mean, so its size grows with the
square root of the mean. The truncated tail mass is far below double precision.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

_TAIL_STDDEVS = 12
_TAIL_MARGIN = 30


def build_poisson_cdf(df: DataFrame, keys: Sequence[str], mean: Column) -> DataFrame:
    """Expand each row of ``df`` into Poisson CDF rows with ``k`` and ``cdf`` = P(X <= k).

    ``keys`` must uniquely identify each input row, and ``mean`` must be positive.
    """
    return _build_cdf_table(df, keys, mean, mean, lit(None), lambda k: mean / k)


def build_binomial_cdf(
    df: DataFrame, keys: Sequence[str], trials: Column, p: float
) -> DataFrame:
    """Like :func:`build_poisson_cdf`, but for Binomial(``trials``, ``p``) with ``0 < p < 1``."""
    mean = trials * p
    return _build_cdf_table(
        df,
        keys,
        mean,
        mean * (1 - p),
        trials,
        lambda k: (trials - k + 1) / k * (p / (1 - p)),
    )


def _build_cdf_table(
    df: DataFrame,
    keys: Sequence[str],
    mean: Column,
    variance: Column,
    max_k: Column,
    pmf_ratio: Callable[[Column], Column],
) -> DataFrame:
    half_width = _TAIL_STDDEVS * sqrt(variance) + _TAIL_MARGIN
    lower_bound = greatest(floor(mean - half_width), lit(0))
    upper_bound = least(ceil(mean + half_width), max_k)
    k = col("k")
    partition_window = Window.partitionBy(*keys)
    cumulative_window = partition_window.orderBy(k).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    log_ratio = when(k > lower_bound, log(pmf_ratio(k))).otherwise(0.0)
    return (
        df.withColumn("k", explode(sequence(lower_bound, upper_bound)))
        .withColumn("log_mass", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(partition_window))
        )
        .withColumn(
            "cdf",
            F.sum("mass").over(cumulative_window)
            / F.sum("mass").over(partition_window),
        )
        .drop("log_mass", "mass")
    )
