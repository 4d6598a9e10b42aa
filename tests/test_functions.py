"""Tests comparing exact arithmetic, wall-clock times and exact ranks with plain Python."""

import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from meterhouse.functions import clock, money
from meterhouse.operators import ranks
from meterhouse.schema import DROPOFF, PICKUP
from meterhouse.sources.datasets import create_local_df
from tests import support
from tests.support import NAN, parse_timestamp, create_trips_df, rows, trip


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(10**9), 10**9), min_size=1, max_size=30))
@example([1000, 1001])
@example([-1000, -1001])
def test_sum_and_mean_match_decimal_arithmetic(spark, cents):
    amounts = create_local_df(
        spark, [(c / 100,) for c in cents] + [(None,), (NAN,)], "x double"
    )
    total = Decimal(sum(cents)) / 100
    mean = (total / len(cents)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    repartitioned_df = amounts.repartition(3)
    result = repartitioned_df.selectExpr(
        money.rounded_sum_sql("x"), money.rounded_mean_sql("x")
    )
    assert tuple(result.first()) == (float(total), float(mean))


def test_sum_and_mean_are_null_when_all_values_are_missing(spark):
    amounts = create_local_df(spark, [(None,), (NAN,)], "x double")
    result = amounts.selectExpr(money.rounded_sum_sql("x"), money.rounded_mean_sql("x"))
    assert tuple(result.first()) == (None, None)


def test_exact_sum_does_not_overflow_when_micros_exceed_long_range(spark):
    amounts = spark.range(100_000).select(lit(4_000_000_000.25).alias("x"))
    assert amounts.agg(money.exact_sum("x")).first()[0] == Decimal("400000000025000")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([2.0, 1e13], Decimal(10**13 + 2), 5_000_000_000_001.0),
        ([1e22, 0.0], Decimal(10**22), 5e21),
        ([0.01, 2.0**80, 0.02, -(2.0**80)], Decimal("0.03"), 0.01),
        ([2.0, math.inf, -math.inf, 1e300], Decimal(2), 2.0),
        ([0.014999, 0.0, 0.0], Decimal("0.014999"), 0.0),
        ([9e29] * 200, None, None),
    ],
)
def test_aggregates_are_exact_for_large_amounts_and_ignore_infinities(
    spark, ansi, values, total, mean
):
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        amounts = create_local_df(spark, zip(values), "x double").withColumn(
            "copies", lit(1)
        )
        sum_exprs = (money.exact_sum("x"), money.weighted_sum("x", "copies"))
        actual = amounts.agg(*sum_exprs, expr(money.rounded_mean_sql("x"))).first()
    assert actual == (total, total, mean)


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts = create_local_df(
        spark, [(1.005,), (-1.005,), (0.004,), (NAN,)], "x double"
    )
    assert rows(amounts.select(money.to_cents("x").alias("c"))) == [
        (101,),
        (-101,),
        (0,),
        (None,),
    ]
    large_amounts = create_local_df(
        spark, [(2.0**42 - 0.375,), (math.inf,)], "x double"
    )
    assert rows(large_amounts.select(money.to_cents("x").alias("c"))) == [
        (2**42 * 100 - 37,),
        (None,),
    ]


def test_percentage_rounds_half_to_even(spark):
    counts = create_local_df(
        spark, [(1, 800), (3, 800), (8, 17), (0, 0)], "part long, whole long"
    )
    result = counts.select(money.percentage(col("part"), col("whole")).alias("pct"))
    assert rows(result) == [(0.12,), (0.38,), (47.06,), (0.0,)]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    result = create_trips_df(
        spark, [trip("2025-03-09 02:30:00", minutes=40.01)]
    ).select(
        clock.hour_of(PICKUP).alias("hour"),
        clock.hour_start(PICKUP).alias("start"),
        clock.weekday_of(PICKUP).alias("weekday"),
        clock.whole_seconds_between(PICKUP, DROPOFF).alias("whole"),
        clock.exact_seconds_between(PICKUP, DROPOFF).alias("exact"),
    )
    assert rows(result) == [
        (2, parse_timestamp("2025-03-09 02:00"), 7, 2400, Decimal("2400.6"))
    ]


@pytest.mark.parametrize("p", [Fraction(1, 4), Fraction(1, 2), Fraction(9, 10)])
@pytest.mark.parametrize("only_near", [False, True])
def test_quantiles_match_python_reference(spark, p, only_near):
    rng = np.random.default_rng(7)
    groups = {size: np.round(rng.normal(0, 50, size)).tolist() for size in range(1, 40)}
    groups[None] = [3.5] * 500 + rng.lognormal(1, 3, 1000).tolist()
    pairs = [(k, v) for k, vs in groups.items() for v in vs]
    values_df = create_local_df(spark, pairs, "k long, v double")
    if only_near:
        ranked_df = ranks.rank_near_quantiles(values_df, ["k"], "v", p)
    else:
        ranked_df = ranks.rank_values(values_df, ["k"], "v")
    quantiles_df = ranked_df.groupBy("k").agg(
        ranks.discrete_quantile("v", p).alias("discrete"),
        ranks.interpolated_quantile("v", p).alias("interpolated"),
    )
    assert {
        key: (discrete, interpolated)
        for key, discrete, interpolated in rows(quantiles_df)
    } == {
        key: (
            sorted(vs)[math.ceil(p * len(vs)) - 1],
            pytest.approx(np.quantile(vs, float(p))),
        )
        for key, vs in groups.items()
    }
