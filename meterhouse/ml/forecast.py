"""Forecast daily pickups per zone.

Individual zones are too noisy to forecast directly, so the forecast is top-down: the citywide level
for each weekday, which tracks recent weeks closely, times the zone's share for that weekday, which
is estimated over a much longer history. Both are exponentially weighted means.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from meterhouse.functions.clock import weekday_of
from meterhouse.operators.demand import daily_zone_demand
from meterhouse.schema import ORIGIN
from meterhouse.sources.storage import materialize

LEVEL_HALF_LIFE_DAYS = 21
SHARE_HALF_LIFE_DAYS = 180

# Smoothing prior: a zone's own seasonality gets 50% weight at this many weighted trips on a weekday.
_WEEKDAY_PRIOR_TRIPS = 20


def forecast_demand(daily_df: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return ``forecast_trips`` per zone for ``days`` days from ``start``, using only earlier data."""
    history = daily_df.filter(col("trip_date") < start).withColumn(
        "weekday", weekday_of("trip_date")
    )
    weight = _decay_weight(start, LEVEL_HALF_LIFE_DAYS)
    levels = (
        history.groupBy("trip_date", "weekday")
        .agg(F.sum("total_trips").alias("city_trips"))
        .groupBy("weekday")
        .agg(
            try_divide(F.sum(weight * col("city_trips")), F.sum(weight)).alias("level")
        )
    )
    forecast = coalesce(col("level") * col("share"), lit(0.0))
    return (
        _compute_weekday_shares(history, start)
        .join(levels, "weekday", "left")
        .withColumn(
            "trip_date", explode(lit([start + timedelta(day) for day in range(days)]))
        )
        .filter(weekday_of("trip_date") == col("weekday"))
        .select(ORIGIN, "trip_date", forecast.alias("forecast_trips"))
    )


def backtest_forecast(trips: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Join the forecast to actuals and a seasonal naive baseline that repeats the last known week."""
    daily_df = materialize(daily_zone_demand(trips), "daily-demand")
    last_week = daily_df.filter(datediff(lit(start), "trip_date").between(1, 7)).select(
        ORIGIN,
        weekday_of("trip_date").alias("weekday"),
        col("total_trips").alias("naive_trips"),
    )
    actuals = daily_df.withColumnRenamed("total_trips", "actual_trips")
    return (
        forecast_demand(daily_df, start, days)
        .withColumn("weekday", weekday_of("trip_date"))
        .join(last_week, [ORIGIN, "weekday"], "left")
        .join(actuals.filter(col("trip_date") >= start), [ORIGIN, "trip_date"], "left")
        .select(ORIGIN, "trip_date", "forecast_trips", "actual_trips", "naive_trips")
        .fillna(0, ["actual_trips", "naive_trips"])
    )


def _decay_weight(start: date, half_life_days: int) -> Column:
    return F.pow(lit(0.5), datediff(lit(start), "trip_date") / half_life_days)


def _compute_weekday_shares(history: DataFrame, start: date) -> DataFrame:
    """Compute each zone's ``share`` of citywide pickups per weekday (seven rows per zone)."""
    weighted_trips = col("total_trips") * _decay_weight(start, SHARE_HALF_LIFE_DAYS)
    weekday_totals = (
        struct(
            lit(day).alias("weekday"),
            F.sum(when(col("weekday") == day, weighted_trips).otherwise(0.0)).alias(
                "trips"
            ),
        )
        for day in range(1, 8)
    )
    zone_totals = history.groupBy(ORIGIN).agg(
        F.sum(weighted_trips).alias("weekly"), array(*weekday_totals).alias("week")
    )

    window = Window.partitionBy("weekday")
    overall_share = try_divide("weekly", F.sum("weekly").over(window))
    expected_trips = overall_share * F.sum("trips").over(window)
    seasonality = (col("trips") + _WEEKDAY_PRIOR_TRIPS) / (
        expected_trips + _WEEKDAY_PRIOR_TRIPS
    )
    return (
        zone_totals.select(ORIGIN, "weekly", inline("week"))
        .withColumn("pull", overall_share * seasonality)
        .select(
            ORIGIN,
            "weekday",
            try_divide("pull", F.sum("pull").over(window)).alias("share"),
        )
    )
