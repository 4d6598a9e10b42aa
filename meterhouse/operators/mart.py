"""Data mart of trips and revenue per hour, origin borough, destination borough and payment type.

The mart is built in two steps. :func:`aggregate_mart_totals` computes exact sums and counts that
are additive across batches, and :func:`finalize_mart` derives the rounded averages for publishing.
This ensures that full rebuilds, incremental merges and streaming all produce the same rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, month
from pyspark.sql.types import LongType, StructType

from meterhouse.functions.clock import day_of, hour_of, year_of
from meterhouse.functions.money import (
    AMOUNT_TYPE,
    exact_sum,
    rounded,
    rounded_mean,
    count_valid_amounts,
)
from meterhouse.operators.zones import with_route_boroughs
from meterhouse.schema import MART_SCHEMA, struct_of

MART_KEYS = (
    "trip_date",
    "pickup_hour",
    "pickup_borough",
    "dropoff_borough",
    "payment_type",
)
MART_TOTALS_SCHEMA = struct_of(
    StructType([MART_SCHEMA[key] for key in MART_KEYS]),
    total_trips=LongType(),
    revenue=AMOUNT_TYPE,
    distance=AMOUNT_TYPE,
    tips=AMOUNT_TYPE,
    trips_with_total=LongType(),
    trips_with_distance=LongType(),
    trips_with_tip_value=LongType(),
)


def build_mart_facts(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Build one fact row per staged trip, with the mart keys and three measures."""
    enriched = with_route_boroughs(
        staged, zones, "pickup_location_id", "dropoff_location_id"
    )
    return enriched.withColumns(
        {
            "trip_date": day_of("pickup_datetime"),
            "pickup_hour": hour_of("pickup_datetime"),
        }
    ).select(*MART_KEYS, "total_amount", "trip_distance", "tip_amount")


def aggregate_mart_totals(facts: DataFrame) -> DataFrame:
    """Aggregate facts by the mart keys into additive sums and their contributing trip counts."""
    return facts.groupBy(*MART_KEYS).agg(
        count("*").alias("total_trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_sum("trip_distance").alias("distance"),
        exact_sum("tip_amount").alias("tips"),
        count_valid_amounts("total_amount").alias("trips_with_total"),
        count_valid_amounts("trip_distance").alias("trips_with_distance"),
        count_valid_amounts("tip_amount").alias("trips_with_tip_value"),
    )


def finalize_mart(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive the published mart columns from the totals, followed by any ``passthrough_cols``."""
    return totals.withColumns(
        {
            "year": year_of("trip_date"),
            "month": month("trip_date").cast("long"),
            "avg_total_amount": rounded_mean("revenue", "trips_with_total"),
            "avg_trip_distance": rounded_mean("distance", "trips_with_distance"),
            "avg_tip_amount": rounded_mean("tips", "trips_with_tip_value"),
            "total_revenue": rounded("revenue"),
        }
    ).select(*MART_SCHEMA.names, *passthrough_cols)


def build_trips_summary(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the full mart from staged trips."""
    return finalize_mart(aggregate_mart_totals(build_mart_facts(staged, zones)))
