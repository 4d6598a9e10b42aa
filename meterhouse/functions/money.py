"""Exact sums, means and percentages for amounts stored as floating point.

Summing doubles gives partition-dependent results, which becomes visible when a mean falls on a
half cent. Casting each row to a decimal is exact but several times slower than the scan itself.
Instead, each amount is split into multiples of 2^32 (blocks), remaining units, and millionths.
Each part is summed as a whole number, and only the totals are cast to decimal.

Decimal precision is limited to 38 digits, so NaN, infinity and magnitudes of 10^30 or more are
treated as missing, and a total of 10^32 or more is null. Results do not depend on ANSI mode.

The ``*_sql`` functions return SQL strings, because catalog views must be defined in SQL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    try_multiply,
    try_sum,
)
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(38, 6)

_BLOCK_SIZE = 2**32


def _amount_sql(column: str) -> str:
    return f"if(abs({column}) < 1e30, {column}, NULL)"


def _blocks_sql(column: str) -> str:
    return f"rint({_amount_sql(column)} / {_BLOCK_SIZE})"


def _millionths_sql(column: str) -> str:
    """Return SQL for the block remainder in millionths (the full amount for any realistic fare)."""
    return f"CAST(rint(({column} - {_blocks_sql(column)} * {_BLOCK_SIZE}) * 1e6) AS BIGINT)"


def sum_sql(column: str) -> str:
    """Return SQL for the decimal sum of non-missing values, which is null if there are none."""
    millionths = _millionths_sql(column)
    blocks = f"try_cast(sum({_blocks_sql(column)}) AS DECIMAL(26, 0)) * {_BLOCK_SIZE}BD"
    units = f"CAST(sum({millionths} div 1000000) AS DECIMAL(19, 0))"
    fraction = f"CAST(sum({millionths} % 1000000) AS DECIMAL(19, 0)) * 0.000001"
    return f"try_add(try_cast({blocks} + {units} AS {AMOUNT_TYPE.simpleString()}), {fraction})"


def rounded_sql(decimal_expr: str) -> str:
    """Return SQL that rounds a decimal to two places (HALF_UP) and casts it to double."""
    return f"CAST(round({decimal_expr}, 2) AS DOUBLE)"


def rounded_sum_sql(column: str) -> str:
    """Return SQL for the exact sum, rounded to two decimal places."""
    return rounded_sql(sum_sql(column))


def rounded_mean_sql(column: str) -> str:
    """Return SQL for the exact mean of non-missing values, rounded to two decimal places."""
    return _rounded_ratio_sql(sum_sql(column), f"count({_amount_sql(column)})")


def _rounded_ratio_sql(total: str, count: str) -> str:
    # Division at precision 38 keeps only six places, so double rounding could cross a half cent.
    # Downcast the total or, if it is too large, truncate it so the quotient is exact at scale 3.
    count = f"CAST(nullif({count}, 0) AS DECIMAL(19, 0))"
    downcast_ratio = rounded_sql(f"try_cast({total} AS DECIMAL(24, 6)) / {count}")
    truncated_ratio = rounded_sql(f"({total} - {total} % ({count} * 0.001)) / {count}")
    return f"coalesce({downcast_ratio}, {truncated_ratio})"


def exact_sum(column: str) -> Column:
    """Aggregate a double column into a decimal sum, ignoring missing values."""
    return expr(sum_sql(column))


def count_valid_amounts(column: str) -> Column:
    """Count the values included in :func:`exact_sum`."""
    return expr(f"count({_amount_sql(column)})")


def rounded_mean(total: str, count: str) -> Column:
    """Divide a stored :func:`exact_sum` by its :func:`count_valid_amounts`; round to two places."""
    return expr(_rounded_ratio_sql(total, count))


def as_decimal(column: str) -> Column:
    """Cast an amount to decimal, returning null for missing values."""
    return expr(_amount_sql(column)).cast(AMOUNT_TYPE)


def weighted_sum(column: str, weight_column: str) -> Column:
    """Compute :func:`exact_sum` with each amount counted ``weight_column`` times."""
    return try_sum(
        try_multiply(as_decimal(column), col(weight_column).cast("decimal(19, 0)"))
    )


def rounded(column: Column | str) -> Column:
    """Round a decimal to two places (HALF_UP) and cast it to double."""
    return F.round(column, 2).cast("double")


def number(column: str) -> Column:
    """Cast the column to double, replacing NaN with null."""
    return expr(f"nanvl(CAST({column} AS DOUBLE), NULL)")


def to_cents(column: str) -> Column:
    """Convert an amount to integer cents (HALF_UP); null if it is missing or overflows a long."""
    remainder = f"({_millionths_sql(column)} + if({column} < 0, 4999, 5000))"
    block_cents = (
        f"try_multiply(try_cast({_blocks_sql(column)} AS BIGINT), {100 * _BLOCK_SIZE})"
    )
    return expr(
        f"try_add({block_cents}, ({remainder} - pmod({remainder}, 10000)) div 10000)"
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded to two places (HALF_EVEN), or 0 if ``denominator`` is 0."""
    ratio = try_divide(
        numerator.cast("decimal(16, 0)") * 100, denominator.cast("decimal(16, 0)")
    )
    return coalesce(bround(ratio, 2).cast("double"), lit(0.0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts or decimals without rounding; null if ``denominator`` is 0 or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
