"""Analytics on cleaned trips: demand, revenue, mobility, the zone network and approximations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators import (
    chains,
    demand,
    mobility,
    network,
    pricing,
    revenue,
    sketches,
)
from meterhouse.operators.cleaning import clean
from meterhouse.operators.inventory import FIRST_YEAR
from meterhouse.queries.snapshot import AS_OF, clean_trips, read_landed_trips
from meterhouse.sources.datasets import read_zones
from meterhouse.sources.storage import materialize


def peak_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup zones for each weekday and hour."""
    return demand.rank_busiest_zones(clean_trips(spark, data_dir))


def demand_moving_average(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return gap-filled daily pickups per borough, with 7-day, 28-day and year-to-date metrics."""
    trips = clean_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return demand.moving_averages(trips, zones, date(FIRST_YEAR, 1, 1), as_of)


def demand_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone's daily pickups against the same weekday in the previous eight weeks."""
    return demand.compute_anomaly_scores(clean_trips(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly trips and revenue between boroughs, in both directions."""
    return revenue.borough_flows(
        clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten routes by revenue, with their rank in the previous month."""
    return revenue.top_routes(clean_trips(spark, data_dir))


def borough_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by year, month and pickup borough, with subtotals and a grand total."""
    return revenue.revenue_rollup(
        clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year growth in each borough's monthly revenue."""
    return revenue.revenue_growth(
        clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_payment_and_tipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment mix and tipping metrics per pickup zone."""
    return revenue.payment_and_tipping(clean_trips(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per percentile of trips, ranked from least to most expensive."""
    return revenue.revenue_by_bucket(clean_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose metered fare is unusually high for their route and year."""
    return revenue.find_fare_outliers(clean_trips(spark, data_dir))


def dynamic_pricing_simulation(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[pricing.Scenario] = pricing.SCENARIOS,
) -> DataFrame:
    """Simulate hourly trips and revenue per zone with surge pricing where demand exceeds supply."""
    return pricing.simulate_surges(clean_trips(spark, data_dir), scenarios)


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly net flow of arriving and departing cabs per zone."""
    return mobility.net_flow(clean_trips(spark, data_dir))


def travel_times_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and upper-tail travel times between boroughs for each hour of the day."""
    return mobility.travel_times(
        clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent trips per day, a lower bound on the required fleet size."""
    return mobility.peak_concurrency(clean_trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait times between a dropoff and the next pickup in the same zone."""
    return mobility.pickup_waits(clean_trips(spark, data_dir))


def back_to_back_trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize chains of back-to-back trips that one cab could have driven."""
    return chains.summarize_chains(clean_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by the long-run distribution of cabs across the zone network."""
    return network.flow_rank(clean_trips(spark, data_dir))


def zone_travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest typical travel time between each pair of connected zones."""
    return network.travel_time_matrix(clean_trips(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas by following each zone's largest outgoing flow."""
    return network.find_catchments(clean_trips(spark, data_dir))


def route_demand_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale historical trips per route to match the latest files' pickups and dropoffs per zone."""
    recent_trips = clean(read_landed_trips(spark, data_dir, "landed_new"))
    return network.balance_routes(clean_trips(spark, data_dir), recent_trips)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 of the trip total per month and pickup borough."""
    return sketches.estimate_fare_quantiles(
        clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes per month, per year and overall from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_route_sketches(
        clean_trips(spark, data_dir)
    )
    return sketches.estimate_distinct_routes(
        materialize(monthly_sketches, "route-sketches")
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes (at least one in 500 trips) using bounded memory."""
    return sketches.find_frequent_routes(clean_trips(spark, data_dir))


def approx_hourly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly trips and revenue from a deterministic 10% sample."""
    return sketches.estimate_hourly_totals(clean_trips(spark, data_dir))
