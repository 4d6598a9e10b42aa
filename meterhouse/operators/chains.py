"""Infer chains of consecutive rides that one cab could have driven. The data has no vehicle ID.

A ride's candidate successor is the first ride from the same vendor that starts in its dropoff zone
within ``max_gap`` of the dropoff. If several rides share a candidate, the latest dropoff is linked.
Two rides are therefore linked if and only if one's dropoff immediately precedes the other's pickup
in the time-ordered events for that vendor and zone. This avoids generating candidate ride pairs.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from meterhouse.functions.clock import day_of, exact_seconds_between
from meterhouse.functions.predicates import all_not_null
from meterhouse.schema import DESTINATION, DROPOFF, ORIGIN, PICKUP, RIDE_KEY
from meterhouse.sources.storage import materialize

MAX_GAP = timedelta(minutes=15)


def summarize_chains(cleaned: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Return the count and total duration of chains per vendor, start date and length in rides."""
    rides = cleaned.filter(
        all_not_null(*RIDE_KEY) & (col(DROPOFF) > col(PICKUP))
    ).select("vendorid", struct(PICKUP, DROPOFF, ORIGIN, DESTINATION).alias("ride"))
    chains = reduce(
        DataFrame.unionByName,
        _iter_completed_chains(_build_initial_segments(rides, max_gap)),
    )
    return chains.groupBy(
        "vendorid", day_of("start_at").alias("start_date"), "chain_length"
    ).agg(
        count("*").alias("chains"),
        F.sum(exact_seconds_between("start_at", "end_at"))
        .cast("double")
        .alias("total_seconds"),
    )


def _link_consecutive_rides(rides: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pair each ``ride`` with its ``next_ride``, dropping rides that have no successor."""
    endpoints = rides.selectExpr(
        "vendorid",
        "ride",
        f"stack(2, ride.{ORIGIN}, ride.{PICKUP}, true, ride.{DESTINATION}, ride.{DROPOFF}, false)"
        " AS (zone, at, is_pickup)",
    )
    # Break ties: if rides start or end in the same zone at the same time, only the first can link.
    events = endpoints.groupBy("at", "zone", "vendorid", "is_pickup").agg(
        F.min("ride").alias("ride")
    )

    # The window is partitioned by day. Events just after midnight are copied to the previous day
    # so its last dropoffs can find a successor. Each dropoff is linked only in its own day.
    event_day = unix_date(day_of("at"))
    partition_days = sequence(unix_date(day_of(col("at") - lit(max_gap))), event_day)
    event_window = Window.partitionBy("day", "zone", "vendorid").orderBy(
        "at", "is_pickup"
    )
    next_ride = lead(when(col("is_pickup"), col("ride"))).over(event_window)
    return (
        events.withColumn("day", explode(partition_days))
        .withColumn("next_ride", next_ride)
        .filter(~col("is_pickup") & (col("day") == event_day))
        .filter(col(f"next_ride.{PICKUP}") <= col("at") + lit(max_gap))
        .select("vendorid", "ride", "next_ride")
    )


def _build_initial_segments(rides: DataFrame, max_gap: timedelta) -> DataFrame:
    """Build one segment per distinct ride.

    A segment is a contiguous part of a chain. It references its successor by start zone and time,
    which form a unique key among a vendor's non-head segments.
    """
    link_endpoints = _link_consecutive_rides(rides, max_gap).selectExpr(
        "vendorid",
        f"stack(2, ride, next_ride.{PICKUP}, NULL, next_ride, NULL, true)"
        " AS (ride, next_at, follows)",
    )
    return (
        rides.unionByName(link_endpoints, allowMissingColumns=True)
        .groupBy(
            col(f"ride.{PICKUP}").alias("start_at"),
            col(f"ride.{ORIGIN}").alias("start_zone"),
            col(f"ride.{DROPOFF}").alias("end_at"),
            col(f"ride.{DESTINATION}").alias("end_zone"),
            "vendorid",
        )
        .agg(
            F.max("next_at").alias("next_at"),
            isnull(F.max("follows")).alias("is_head"),
            lit(1).cast("long").alias("chain_length"),
        )
    )


def _iter_completed_chains(segments: DataFrame) -> Iterator[DataFrame]:
    """Yield the chains completed in each pass. Pointer jumping takes log n passes for n rides."""
    while True:
        segments = materialize(segments, "chain-segments")
        yield segments.filter(col("is_head") & isnull("next_at"))
        if segments.filter(col("is_head") & isnotnull("next_at")).isEmpty():
            return
        segments = _extend_segments(segments)


def _extend_segments(segments: DataFrame) -> DataFrame:
    """Merge each segment with its successor, keeping tail segments that are still referenced."""
    predecessors = segments.filter(isnotnull("next_at")).alias("front")
    successors = segments.filter(~col("is_head")).alias("back")
    pairs = predecessors.join(
        successors,
        expr(
            "front.next_at = back.start_at AND front.end_zone = back.start_zone"
            " AND front.vendorid = back.vendorid"
        ),
    )
    merged_cols = {
        **{name: col(f"front.{name}") for name in segments.columns},
        **{name: col(f"back.{name}") for name in ("end_at", "end_zone", "next_at")},
        "chain_length": col("front.chain_length") + col("back.chain_length"),
    }
    merged = struct(*(column.alias(name) for name, column in merged_cols.items()))
    tail = when(isnull("back.next_at"), struct("back.*"))
    return pairs.select(inline(array(merged, tail))).filter(all_not_null("start_at"))
