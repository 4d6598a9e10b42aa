"""Mobility metrics: net flow, travel times, peak concurrency and pickup waits.

Order-dependent metrics pre-aggregate events by timestamp and use windows partitioned by day.
State that crosses day boundaries is computed from one summary row per day. As a result, no task
sorts more than one day's distinct timestamps, even for heavily skewed zones.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct, when

from meterhouse.functions.clock import (
    day_of,
    exact_seconds_between,
    hour_of,
    hour_start,
    whole_seconds_between,
)
from meterhouse.functions.predicates import all_not_null
from meterhouse.operators.ranks import (
    MEDIAN,
    interpolated_quantile,
    rank_near_quantiles,
    with_ranks,
)
from meterhouse.operators.zones import with_route_boroughs
from meterhouse.schema import DESTINATION, DROPOFF, ORIGIN, PICKUP, ROUTE

SHORT_WAIT_SECONDS = 900
SLOW_QUANTILE = Fraction(9, 10)


def _explode_trip_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into a pickup event and a dropoff event, each with a zone and timestamp."""
    return trips.selectExpr(
        f"stack(2, {ORIGIN}, {PICKUP}, true, {DESTINATION}, {DROPOFF}, false)"
        " AS (locationid, at, is_pickup)"
    )


def _count_trip_events(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(
        count_if("is_pickup").alias("departures"),
        count_if(~col("is_pickup")).alias("arrivals"),
    )


def net_flow(cleaned: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total since midnight."""
    events = _explode_trip_events(cleaned).filter(all_not_null("locationid", "at"))
    events = events.withColumn("hour_start", hour_start("at"))
    hourly = _count_trip_events(events, "locationid", "hour_start")
    day_window = Window.partitionBy(day_of("hour_start"), "locationid").orderBy(
        "hour_start"
    )
    return hourly.withColumn(
        "net_inflow", col("arrivals") - col("departures")
    ).withColumn("day_balance", F.sum("net_inflow").over(day_window))


def travel_times(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the exact median and p90 duration, and median speed, per borough pair and hour."""
    keys = ["pickup_borough", "dropoff_borough", "pickup_hour"]
    valid_trips = cleaned.withColumns(
        {
            "seconds": whole_seconds_between(PICKUP, DROPOFF),
            "pickup_hour": hour_of(PICKUP),
        }
    ).filter(col("seconds") >= 1)
    measures = with_route_boroughs(valid_trips, zones).selectExpr(
        *keys,
        "stack(2, true, double(seconds), false, trip_distance * 3600 / seconds)"
        " AS (is_duration, value)",
    )
    quantiles = (
        rank_near_quantiles(
            measures, [*keys, "is_duration"], "value", MEDIAN, SLOW_QUANTILE
        )
        .groupBy(*keys, "is_duration")
        .agg(
            F.max("group_size").alias("trips"),
            interpolated_quantile("value", MEDIAN).alias("median"),
            interpolated_quantile("value", SLOW_QUANTILE).alias("p90"),
        )
    )
    is_duration = col("is_duration")
    return quantiles.groupBy(*keys).agg(
        F.max("trips").alias("total_trips"),
        F.max(when(is_duration, col("median"))).alias("median_seconds"),
        F.max(when(is_duration, col("p90"))).alias("p90_seconds"),
        F.max(when(~is_duration, col("median"))).alias("median_mph"),
    )


def peak_concurrency(cleaned: DataFrame) -> DataFrame:
    """Find each date's peak concurrent trips, measured at pickups, and when it first occurred."""
    event_counts = _count_trip_events(
        _explode_trip_events(cleaned.filter(col(DROPOFF) > col(PICKUP))), "at"
    )
    delta = col("departures") - col("arrivals")
    running_delta = F.sum(delta).over(Window.partitionBy("trip_date").orderBy("at"))
    # Trips carried over from earlier days add a constant offset, so the peak time is unaffected.
    peak_sort_key = struct(-col("level"), "at", "level")
    daily = (
        event_counts.withColumn("trip_date", day_of("at"))
        .withColumn("level", running_delta)
        .groupBy("trip_date")
        .agg(
            F.sum("departures").alias("total_trips"),
            F.sum(delta).alias("change"),
            F.min(when(col("departures") > 0, peak_sort_key)).alias("peak"),
        )
    )
    active_at_midnight = F.sum("change").over(Window.orderBy("trip_date")) - col(
        "change"
    )
    return daily.select(
        "trip_date",
        "total_trips",
        (active_at_midnight + col("peak.level")).alias("peak_trips"),
        col("peak.at").alias("peak_at"),
    ).filter(col("total_trips") > 0)


def pickup_waits(cleaned: DataFrame) -> DataFrame:
    """Summarize the wait from a dropoff to the zone's next pickup, per dropoff zone and hour."""
    keys = [DESTINATION, "dropoff_hour"]
    wait_histogram = (
        _dropoffs_with_next_pickup(cleaned)
        .groupBy(
            col("locationid").alias(DESTINATION),
            hour_of("at").alias("dropoff_hour"),
            exact_seconds_between("at", "next_pickup").cast("double").alias("wait"),
        )
        .agg(F.sum("arrivals").alias("copies"))
    )
    short_wait_count = when(col("wait") <= SHORT_WAIT_SECONDS, col("copies")).otherwise(
        0
    )
    return (
        with_ranks(wait_histogram, keys, "wait")
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("dropoffs"),
            F.max("group_size").alias("followed"),
            F.sum(short_wait_count).alias("within_15_minutes"),
            interpolated_quantile("wait", MEDIAN).alias("median_wait_seconds"),
        )
    )


def _dropoffs_with_next_pickup(cleaned: DataFrame) -> DataFrame:
    """Return one row per zone and dropoff time with ``arrivals`` and the zone's ``next_pickup``."""
    valid_trips = cleaned.filter(all_not_null(*ROUTE) & (col(DROPOFF) > col(PICKUP)))
    events = _explode_trip_events(valid_trips)
    event_counts = _count_trip_events(events, "at", "locationid").withColumn(
        "day", day_of("at")
    )

    # Add the zone's first pickup after each day to that day's partition to match its last dropoffs.
    daily = events.groupBy("locationid", day_of("at").alias("day")).agg(
        F.min(when(col("is_pickup"), col("at"))).alias("first_pickup")
    )
    zone_window = Window.partitionBy("locationid").orderBy(desc("day"))
    later_days_window = zone_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_pickups = daily.select(
        "locationid",
        "day",
        F.min("first_pickup").over(later_days_window).alias("at"),
        lit(1).alias("departures"),
        lit(0).alias("arrivals"),
    )

    lookahead_window = Window.partitionBy("day", "locationid").orderBy(desc("at"))
    next_pickup = F.min(when(col("departures") > 0, col("at"))).over(lookahead_window)
    return (
        event_counts.unionByName(boundary_pickups)
        .withColumn("next_pickup", next_pickup)
        .filter("arrivals > 0")
    )
