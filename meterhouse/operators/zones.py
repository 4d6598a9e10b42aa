"""Parse and update the zone lookup, and enrich trips with boroughs.

The joins have no broadcast hint. Spark broadcasts the lookup if it fits within
``spark.sql.autoBroadcastJoinThreshold``; a larger one is shuffled, with skewed partitions split at
runtime.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_csv,
    isnull,
    lead,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from meterhouse.functions.clock import month_of
from meterhouse.functions.money import exact_sum
from meterhouse.functions.predicates import all_not_null
from meterhouse.schema import DESTINATION, ORIGIN, PICKUP

_CSV_FIELDS = (
    "id string, borough string, zone string, service_zone string, malformed string"
)
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}


def with_borough(
    trips: DataFrame, zones: DataFrame, zone_col: str, output_col: str
) -> DataFrame:
    """Look up the borough for ``zone_col`` and add it as ``output_col``.

    Trips with an unmatched zone are kept with a null borough. Duplicate zone IDs in the lookup
    duplicate the matching trips; the join does not deduplicate, and the quality gate reports them.
    """
    lookup = zones.selectExpr("locationid AS _zone", f"borough AS {output_col}")
    return trips.join(lookup, col(zone_col) == col("_zone"), "left").drop("_zone")


def with_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_borough``."""
    return with_borough(trips, zones, ORIGIN, "pickup_borough")


def with_route_boroughs(
    trips: DataFrame,
    zones: DataFrame,
    origin: str = ORIGIN,
    destination: str = DESTINATION,
) -> DataFrame:
    """Add ``pickup_borough`` and ``dropoff_borough``."""
    enriched_trips = with_borough(trips, zones, origin, "pickup_borough")
    return with_borough(enriched_trips, zones, destination, "dropoff_borough")


def parse_lookup_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` as zone lookup CSV records, skipping blank lines and headers.

    Adds ``locationid`` and ``borough``, or a ``reject_reason``: ``field_count`` unless the line has
    four fields, ``bad_id`` unless the first is an unsigned integer of up to 18 digits.
    """
    records = lines.filter(trim("line_text") != "").withColumn(
        "record", from_csv("line_text", _CSV_FIELDS, _CSV_OPTIONS)
    )
    first_field = coalesce("record.id", lit(""))
    zone_id = trim(first_field)
    reason = when(col("record.malformed").isNotNull(), "field_count").when(
        ~zone_id.rlike(r"\A[0-9]{1,18}\z"), "bad_id"
    )
    return records.filter(lower(first_field) != "locationid").select(
        *lines.columns,
        when(reason.isNull(), zone_id.try_cast("long")).alias("locationid"),
        when(reason.isNull(), nullif("record.borough", lit(""))).alias("borough"),
        reason.alias("reject_reason"),
    )


def apply_revisions(zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply each zone's latest revision, returning its old and new borough and the merge action."""
    existing_zones = (
        zones.filter(all_not_null("locationid"))
        .groupBy("locationid")
        .agg(F.min("borough").alias("old_borough"), lit(True).alias("listed"))
    )
    latest_revisions = (
        revisions.filter(all_not_null("locationid"))
        .groupBy("locationid")
        .agg(F.max(struct("effective_at", "revision_id", "borough")).alias("last"))
    )
    borough = when(isnull("last"), col("old_borough")).otherwise(col("last.borough"))
    action = (
        when(isnull("listed"), "inserted")
        .when(borough.eqNullSafe(col("old_borough")), "unchanged")
        .otherwise("updated")
    )
    return existing_zones.join(latest_revisions, "locationid", "full").select(
        "locationid",
        "old_borough",
        borough.alias("borough"),
        action.alias("merge_action"),
    )


def restate_boroughs(
    cleaned: DataFrame, zones: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Aggregate monthly trips and revenue by stored pickup borough and borough as of pickup time.

    Revisions are converted to non-overlapping validity periods, so each trip matches at most one.
    """
    revision_window = Window.partitionBy("locationid").orderBy(
        "effective_at", "revision_id"
    )
    validity_periods = revisions.select(
        "locationid",
        "borough",
        col("effective_at").alias("valid_from"),
        lead("effective_at").over(revision_window).alias("valid_until"),
    )
    valid_at_pickup = (
        (col(ORIGIN) == col("locationid"))
        & (col(PICKUP) >= col("valid_from"))
        & (isnull("valid_until") | (col(PICKUP) < col("valid_until")))
    )
    restated = when(isnull("valid_from"), col("pickup_borough")).otherwise(
        col("borough")
    )
    return (
        with_pickup_borough(cleaned, zones)
        .join(validity_periods, valid_at_pickup, "left")
        .groupBy(
            month_of(PICKUP).alias("trip_month"),
            "pickup_borough",
            restated.alias("restated_borough"),
        )
        .agg(
            count("*").alias("total_trips"),
            exact_sum("total_amount").cast("double").alias("total_revenue"),
        )
    )


def find_unmatched_zones(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff zone IDs that lack a borough, with the reason and trip totals."""
    trip_ends = cleaned.unpivot(
        [PICKUP, "total_amount"],
        [col(ORIGIN).alias("pickup"), col(DESTINATION).alias("dropoff")],
        "trip_end",
        "locationid",
    )
    zone_stats = trip_ends.groupBy("trip_end", "locationid").agg(
        count("*").alias("total_trips"),
        exact_sum("total_amount").cast("double").alias("total_revenue"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )
    borough_counts = zones.groupBy("locationid").agg(count("borough").alias("boroughs"))
    reason = (
        when(isnull("locationid"), "null_id")
        .when(isnull("boroughs"), "not_listed")
        .when(col("boroughs") == 0, "no_borough")
    )
    return (
        zone_stats.join(borough_counts, "locationid", "left")
        .select(
            "trip_end", "locationid", reason.alias("reason"), *zone_stats.columns[2:]
        )
        .filter(all_not_null("reason"))
    )
