"""Pickup demand by location and time.

Trips are pre-aggregated by day or time slot, so window partition sizes are bounded by the number
of dates or zones, regardless of trip volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from meterhouse.functions.clock import day_of, hour_of, weekday_of
from meterhouse.functions.predicates import all_not_null
from meterhouse.operators.zones import with_pickup_borough
from meterhouse.schema import ORIGIN, PICKUP

BASELINE_WEEKS = 8


def daily_zone_demand(cleaned: DataFrame) -> DataFrame:
    """Count pickups per zone and date."""
    return (
        cleaned.filter(all_not_null(PICKUP, ORIGIN))
        .groupBy(ORIGIN, day_of(PICKUP).alias("trip_date"))
        .agg(count("*").alias("total_trips"))
    )


def rank_busiest_zones(cleaned: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` pickup zones per weekday and hour, with their share of that slot."""
    counts = (
        cleaned.filter(all_not_null(PICKUP, ORIGIN))
        .groupBy(
            weekday_of(PICKUP).alias("pickup_weekday"),
            hour_of(PICKUP).alias("pickup_hour"),
            ORIGIN,
        )
        .agg(count("*").alias("total_trips"))
    )
    slot_window = Window.partitionBy("pickup_weekday", "pickup_hour")
    rank = row_number().over(slot_window.orderBy(desc("total_trips"), ORIGIN))
    return counts.select(
        "pickup_weekday",
        "pickup_hour",
        rank.cast("long").alias("zone_rank"),
        ORIGIN,
        "total_trips",
        (col("total_trips") / F.sum("total_trips").over(slot_window)).alias(
            "share_of_slot"
        ),
    ).filter(col("zone_rank") <= top_n)


def moving_averages(
    cleaned: DataFrame, zones: DataFrame, start: date, end: date
) -> DataFrame:
    """Count pickups per borough for every date from ``start`` to ``end``, with moving averages."""
    trips_in_range = cleaned.withColumn("day", day_of(PICKUP)).filter(
        col("day").between(start, end)
    )
    daily_counts = (
        with_pickup_borough(trips_in_range, zones)
        .groupBy("pickup_borough", "day")
        .count()
    )

    # Fill date gaps: each day with trips generates the missing dates after it, and the first also
    # generates those before it.
    borough_window = Window.partitionBy("pickup_borough")
    day_window = borough_window.orderBy("day")
    fill_start = when(row_number().over(day_window) == 1, lit(start)).otherwise(
        col("day")
    )
    fill_end = coalesce(date_sub(lead("day").over(day_window), 1), lit(end))
    gap_filled = (
        daily_counts.withColumn(
            "dates", sequence(unix_date(fill_start), unix_date(fill_end))
        )
        .withColumn("date_number", explode("dates"))
        .withColumn("trip_date", date_from_unix_date("date_number"))
        .withColumn("total_trips", expr("if(trip_date = day, count, 0)"))
    )

    trip_date_window = borough_window.orderBy("trip_date")
    ytd_window = Window.partitionBy("pickup_borough", year("trip_date")).orderBy(
        "trip_date"
    )
    return gap_filled.select(
        "pickup_borough",
        "trip_date",
        "total_trips",
        avg("total_trips").over(trip_date_window.rowsBetween(-6, 0)).alias("avg_7d"),
        avg("total_trips").over(trip_date_window.rowsBetween(-27, 0)).alias("avg_28d"),
        F.sum("total_trips").over(ytd_window).alias("year_to_date_trips"),
    )


def weekly_baseline_window(
    series_keys: list[Column | str], time_col: str, weeks: int = BASELINE_WEEKS
) -> WindowSpec:
    """Build a per-series window over the same weekday in the preceding ``weeks`` weeks."""
    weekday_window = Window.partitionBy(*series_keys, weekday_of(time_col))
    return weekday_window.orderBy(unix_date(day_of(time_col))).rangeBetween(
        -7 * weeks, -7
    )


def with_weekly_baseline(
    counts: DataFrame,
    series_keys: list[Column | str],
    time_col: str,
    weeks: int = BASELINE_WEEKS,
    only_days: Column | None = None,
) -> DataFrame:
    """Add the mean and population stddev of ``total_trips`` for the same weekday in prior weeks.

    ``counts`` must have at most one row per series and date. Missing weeks count as 0. If given,
    ``only_days`` must be a non-empty array of those prior dates, and all other weeks are excluded.
    """
    observation = struct(day_of(time_col).alias("day"), "total_trips")
    prior_weeks = collect_list(observation).over(
        weekly_baseline_window(series_keys, time_col, weeks)
    )
    history = counts.withColumn("_seen", prior_weeks)
    sample_size = lit(weeks)
    if only_days is not None:
        prior_weeks = F.filter(
            "_seen", lambda week: array_contains(only_days, week["day"])
        )
        history = history.withColumn("_seen", prior_weeks)
        sample_size = size(only_days)
    trip_counts = col("_seen.total_trips")
    mean = col("baseline_mean")
    missing_sum_squares = (sample_size - size(trip_counts)) * mean * mean
    sum_squares = aggregate(
        trip_counts, missing_sum_squares, lambda acc, n: acc + (n - mean) * (n - mean)
    )
    return (
        history.withColumn(
            "baseline_mean",
            aggregate(trip_counts, lit(0.0), lambda acc, n: acc + n) / sample_size,
        )
        .withColumn("baseline_stddev", sqrt(sum_squares / sample_size))
        .drop("_seen")
    )


def compute_anomaly_scores(
    cleaned: DataFrame, weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Compute z-scores of daily zone pickups against the weekly baseline; null if stddev is 0."""
    demand = with_weekly_baseline(
        daily_zone_demand(cleaned), [ORIGIN], "trip_date", weeks
    )
    deviation = col("total_trips") - col("baseline_mean")
    return demand.withColumn("z_score", try_divide(deviation, "baseline_stddev"))
