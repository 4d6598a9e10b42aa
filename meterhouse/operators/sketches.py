"""Approximate aggregations using sketches whose size does not grow with the number of trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    split,
    trunc,
    when,
    xxhash64,
)

from meterhouse.functions.clock import hour_of, month_of
from meterhouse.functions.money import weighted_sum
from meterhouse.functions.predicates import all_not_null
from meterhouse.operators.zones import with_pickup_borough
from meterhouse.schema import DESTINATION, ORIGIN, PICKUP, ROUTE

# 2**14 registers give distinct counts a standard error of 0.8%, in at most 16 KB.
_ROUTE_SKETCH_BITS = 14
_HEAVY_ROUTE_SHARDS = 16


def estimate_fare_quantiles(
    cleaned: DataFrame, zones: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 total amount per month and borough, within n / accuracy ranks."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("total_amount", list(quantiles.values()), accuracy)
    return (
        with_pickup_borough(cleaned, zones)
        .groupBy(month_of(PICKUP).alias("trip_month"), "pickup_borough")
        .agg(
            count("*").alias("total_trips"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def build_monthly_route_sketches(cleaned: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each month's routes, along with its trip count."""
    return (
        cleaned.filter(all_not_null(PICKUP, *ROUTE))
        .groupBy(month_of(PICKUP).alias("trip_month"))
        .agg(
            count("*").alias("total_trips"),
            hll_sketch_agg(xxhash64(*ROUTE), _ROUTE_SKETCH_BITS).alias("routes"),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per month, per year and overall by merging monthly sketches."""
    grain = when(grouping("trip_year") == 1, "all").when(
        grouping("trip_month") == 1, "year"
    )
    periods = (
        sketches.withColumn("trip_year", trunc("trip_month", "year"))
        .rollup("trip_year", "trip_month")
        .agg(
            grain.otherwise("month").alias("grain"),
            F.sum("total_trips").alias("total_trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
        )
    )
    period_start = coalesce("trip_month", "trip_year").alias("period_start")
    return periods.select("grain", period_start, "total_trips", "distinct_routes")


def find_frequent_routes(cleaned: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find every route with at least ``min_share`` of all trips, and none below half that share.

    Routes are hashed to a fixed number of frequent-items sketches, which are merged in parallel. With
    k counters, a sketch's error is at most 3.5 / k of its trips: under a quarter of ``min_share``.
    """
    num_counters = round(16 / min_share)
    route_key = f"concat_ws(' ', {ORIGIN}, {DESTINATION})"
    shards = (
        cleaned.filter(all_not_null(*ROUTE))
        .groupBy(pmod(xxhash64(*ROUTE), lit(_HEAVY_ROUTE_SHARDS)))
        .agg(
            count("*").alias("trips"),
            expr(
                f"approx_top_k({route_key}, {num_counters // 8}, {num_counters})"
            ).alias("frequent"),
        )
    )
    zone_ids = split("item", " ").cast("array<bigint>")
    return (
        shards.withColumn("all_trips", F.sum("trips").over(Window.partitionBy()))
        .select(inline("frequent"), "all_trips")
        .filter(col("count") >= 0.75 * min_share * col("all_trips"))
        .select(
            zone_ids[0].alias(ORIGIN),
            zone_ids[1].alias(DESTINATION),
            col("count").alias("estimated_trips"),
            "all_trips",
        )
    )


def deterministic_sample(
    df: DataFrame, sample_interval: int, seed: int = 0
) -> DataFrame:
    """Sample rows with probability 1 / ``sample_interval``, returning their counts in ``copies``.

    Sampling depends only on row content, so it is independent of partitioning. A plain hash filter
    would keep all duplicates of a row or none, causing large errors on skewed data. Instead,
    systematic sampling takes every n-th duplicate, starting from a hash-derived offset.
    """
    offset = pmod(xxhash64(lit(seed), *df.columns), lit(sample_interval))
    counts = df.groupBy(*df.columns).agg((count("*") + offset).alias("copies"))
    return counts.withColumn("copies", expr(f"copies div {sample_interval}")).filter(
        "copies > 0"
    )


def estimate_hourly_totals(cleaned: DataFrame, sample_interval: int = 10) -> DataFrame:
    """Estimate trips and revenue for all 24 hours of the day from a deterministic sample."""
    trips = cleaned.filter(all_not_null(PICKUP)).withColumn(
        "pickup_hour", hour_of(PICKUP)
    )
    estimates = (
        deterministic_sample(
            trips.select("pickup_hour", "total_amount"), sample_interval
        )
        .groupBy("pickup_hour")
        .agg(
            F.sum("copies").alias("sample_trips"),
            (F.sum("copies") * sample_interval).alias("estimated_trips"),
            (weighted_sum("total_amount", "copies") * sample_interval)
            .cast("double")
            .alias("estimated_revenue"),
        )
    )
    hours = cleaned.sparkSession.range(24, numPartitions=1).toDF("pickup_hour")
    return hours.join(estimates, "pickup_hour", "left").fillna(0).orderBy("pickup_hour")
