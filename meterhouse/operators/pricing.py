"""Simulate the effect of surge pricing on trip counts and revenue."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    stack,
    struct,
)

from meterhouse.functions.clock import hour_of, hour_start
from meterhouse.functions.money import exact_sum, number
from meterhouse.functions.predicates import all_not_null
from meterhouse.schema import DESTINATION, DROPOFF, ORIGIN, PICKUP, ROUTE
from meterhouse.sources.storage import materialize


@dataclass(frozen=True)
class Scenario:
    """A surge pricing scenario: the maximum fare multiplier and the price elasticity of demand."""

    max_multiplier: float
    elasticity: float


SCENARIOS = tuple(
    Scenario(cap, elasticity) for cap in (1.5, 2.0) for elasticity in (-0.5, -1.5)
)


def simulate_surges(
    cleaned: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Compute actual and expected trips and revenue per scenario, pickup zone and hour of day.

    Each metered fare is multiplied by its zone's demand ratio, clamped between 1 and the scenario's
    maximum. The trip is then weighted by the probability that it is still taken at that price.
    Trips missing a positive fare, a zone or a timestamp are excluded. All scenarios share one pass.
    """
    if not scenarios or min(scenario.max_multiplier for scenario in scenarios) < 1:
        raise ValueError("Give at least one scenario, and no max_multiplier below 1")
    trips = cleaned.filter(
        (number("fare_amount") > 0) & all_not_null(*ROUTE, PICKUP, DROPOFF)
    )
    return (
        trips.withColumn("hour", hour_start(PICKUP))
        .join(
            materialize(_compute_demand_ratios(trips), "pressures"),
            [ORIGIN, "hour"],
            "left",
        )
        .groupBy(ORIGIN, hour_of(PICKUP).alias("pickup_hour"))
        .agg(
            count("*").alias("total_trips"),
            exact_sum("total_amount").cast("double").alias("actual_revenue"),
            array(*map(_aggregate_scenario, dict.fromkeys(scenarios))).alias(
                "outcomes"
            ),
        )
        .select("*", inline("outcomes"))
        .select(
            *("max_multiplier", "elasticity", ORIGIN, "pickup_hour", "total_trips"),
            *("surged_trips", "actual_revenue", "expected_trips", "expected_revenue"),
        )
    )


def _compute_demand_ratios(trips: DataFrame) -> DataFrame:
    """Return (pickups + 1) / (dropoffs + 1) for each zone's previous clock hour, where above 1."""
    pickup = (col(ORIGIN), hour_start(PICKUP), lit(1), lit(0))
    dropoff = (col(DESTINATION), hour_start(DROPOFF), lit(0), lit(1))
    return (
        trips.select(
            stack(lit(2), *pickup, *dropoff).alias(ORIGIN, "hour", "left", "came")
        )
        .groupBy(ORIGIN, (col("hour") + lit(timedelta(hours=1))).alias("hour"))
        .agg(((F.sum("left") + 1) / (F.sum("came") + 1)).alias("pressure"))
        .filter("pressure > 1")
    )


def _aggregate_scenario(scenario: Scenario) -> Column:
    multiplier = least(
        coalesce("pressure", lit(1.0)), lit(float(scenario.max_multiplier))
    )
    price = col("total_amount") + (multiplier - 1) * col("fare_amount")
    weight = (price / col("total_amount")) ** scenario.elasticity
    return struct(
        lit(float(scenario.max_multiplier)).alias("max_multiplier"),
        lit(float(scenario.elasticity)).alias("elasticity"),
        count_if(multiplier > 1).alias("surged_trips"),
        F.sum(weight).alias("expected_trips"),
        F.sum(weight * price).alias("expected_revenue"),
    )
