"""Audits of the raw trips: misdated rows, duplicates, refunds, totals, value ranges and outages."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnan,
    lead,
    least,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, NumericType

from meterhouse.functions.clock import day_of, month_number, month_of
from meterhouse.functions.money import to_cents, weighted_sum
from meterhouse.functions.predicates import all_not_null
from meterhouse.operators.cleaning import is_clean
from meterhouse.operators.inventory import (
    list_source_files,
    source_file_in,
    parse_file_month,
)
from meterhouse.schema import (
    PICKUP,
    RAW_COLUMNS,
    RIDE_KEY,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    pickup_first,
)
from meterhouse.sources.storage import materialize

# The amounts that should add up to total_amount.
TOTAL_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

MAX_BROADCAST_HASHES = 4_000_000


def audit_pickup_months(trips: DataFrame) -> DataFrame:
    """Count rows per source file and pickup month, and report how many months late they arrived."""
    counts = trips.groupBy("source_file", month_of(PICKUP).alias("trip_month")).count()
    file_month = parse_file_month("source_file")
    file_row_count = F.sum("count").over(Window.partitionBy("source_file"))
    return counts.select(
        "source_file",
        "trip_month",
        file_month.alias("file_month"),
        (month_number(file_month) - month_number("trip_month")).alias("months_late"),
        col("count").alias("row_count"),
        (col("count") / file_row_count).alias("share_of_file"),
    )


def find_duplicates(
    trips: DataFrame, max_broadcast_hashes: int = MAX_BROADCAST_HASHES
) -> DataFrame:
    """Find groups of rows identical in all trip columns, with their size and source file summary.

    The first pass shuffles only row hashes. If the duplicate hashes are few enough to broadcast,
    only matching rows are compared in full; otherwise all rows are. In both cases, duplicates are
    partially aggregated before the shuffle, and each group collects only distinct file names.
    """
    row_hash = xxhash64(*RIDE_KEY, "total_amount")
    duplicate_hashes = (
        trips.groupBy(row_hash.alias("hash")).count().filter("count > 1").select("hash")
    )
    duplicate_hashes = materialize(duplicate_hashes, "repeated-hashes")
    if duplicate_hashes.count() <= max_broadcast_hashes:
        trips = trips.join(
            broadcast(duplicate_hashes), row_hash == col("hash"), "left_semi"
        )
    groups = trips.groupBy(*pickup_first(TRIP_COLUMNS)).agg(
        count("*").alias("copies"), collect_set("source_file").alias("files")
    )
    return groups.filter(col("copies") > 1).select(
        *TRIP_COLUMNS,
        "copies",
        size("files").cast("long").alias("file_count"),
        array_min("files").alias("first_file"),
        array_max("files").alias("last_file"),
    )


def diff_republished_files(trips: DataFrame, landed: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the loaded and landed versions of the same file.

    Both inputs use the raw schema. Partition pruning skips the rest of the raw table. A corrected
    trip appears as two rows, one removed and one added.
    """
    loaded_trips = trips.filter(source_file_in(list_source_files(landed)))
    before = loaded_trips.withColumn("loaded", lit(True))
    after = landed.filter(source_file_in(list_source_files(loaded_trips))).withColumn(
        "loaded", lit(False)
    )
    return (
        before.unionByName(after)
        .groupBy(*RAW_COLUMNS)
        .agg(
            count_if("loaded").alias("loaded_copies"),
            count_if(~col("loaded")).alias("landed_copies"),
        )
        .filter(col("loaded_copies") != col("landed_copies"))
    )


def select_charges_and_refunds(trips: DataFrame) -> DataFrame:
    """Select the ride key, absolute total and ``is_refund`` for clean or negative-total trips."""
    is_refund = col("total_amount") < 0
    return trips.filter(is_clean() | is_refund).select(
        *RIDE_KEY,
        F.abs("total_amount").alias("total_amount"),
        is_refund.alias("is_refund"),
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Summarize charges, refunds, matched refunds, and gross and reversed revenue per month.

    Rows with the same ride key and amount are interchangeable, so matching uses counts instead of
    a join: the number of matches is the smaller of the charge and refund counts.
    """
    ride_counts = (
        select_charges_and_refunds(trips)
        .groupBy(*pickup_first(RIDE_KEY), "total_amount")
        .agg(
            count_if(~col("is_refund")).alias("charges"),
            count_if("is_refund").alias("refunds"),
        )
    )
    match_count = when(all_not_null(*RIDE_KEY), least("charges", "refunds")).otherwise(
        0
    )
    by_amount = ride_counts.groupBy(
        month_of(PICKUP).alias("trip_month"), "total_amount"
    ).agg(
        F.sum("charges").alias("charges"),
        F.sum("refunds").alias("refunds"),
        F.sum(match_count).alias("pairs"),
    )
    return by_amount.groupBy("trip_month").agg(
        F.sum("charges").alias("charges"),
        F.sum("refunds").alias("refunds"),
        F.sum("pairs").alias("matched_refunds"),
        weighted_sum("total_amount", "charges").cast("double").alias("gross_revenue"),
        weighted_sum("total_amount", "pairs").cast("double").alias("reversed_revenue"),
    )


def reconcile_totals(cleaned: DataFrame) -> DataFrame:
    """Summarize discrepancies between totals and their summed components per vendor and month."""
    component_sum = reduce(
        add, (coalesce(to_cents(name), lit(0)) for name in TOTAL_COMPONENTS)
    )
    gap = col("gap")
    return (
        cleaned.withColumn("gap", to_cents("total_amount") - component_sum)
        .groupBy("vendorid", month_of(PICKUP).alias("trip_month"))
        .agg(
            count("*").alias("total_trips"),
            count_if(gap > 0).alias("over_trips"),
            count_if(gap < 0).alias("under_trips"),
            F.sum(gap).alias("net_gap_cents"),
            F.max(F.abs(gap)).alias("max_gap_cents"),
        )
    )


def profile_columns(trips: DataFrame) -> DataFrame:
    """Profile numeric columns per file in one scan: nulls, NaNs, exact distinct count, min, max."""
    fields = [field for field in TRIP_SCHEMA if isinstance(field.dataType, NumericType)]
    # Unpivot integers into a separate column: large distinct values could collide as doubles.
    stack_args = ", ".join(
        (
            f"{position}, NULL, {field.name}"
            if isinstance(field.dataType, DoubleType)
            else f"{position}, {field.name}, NULL"
        )
        for position, field in enumerate(fields)
    )
    value_counts = (
        trips.selectExpr(
            "source_file",
            f"stack({len(fields)}, {stack_args}) AS (position, whole, real)",
        )
        .groupBy("source_file", "position", "whole", "real")
        .count()
    )
    value = coalesce("real", col("whole").cast("double"))
    valid_value = when(~isnan(value), value)
    column_name = lit([field.name for field in fields])[col("position")]
    return value_counts.groupBy("source_file", column_name.alias("column_name")).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(value.isNull(), col("count")).otherwise(0)).alias("null_count"),
        F.sum(when(isnan(value), col("count")).otherwise(0)).alias("nan_count"),
        count(valid_value).alias("distinct_count"),
        F.min(valid_value).alias("min_value"),
        F.max(valid_value).alias("max_value"),
    )


def find_coverage_gaps(trips: DataFrame) -> DataFrame:
    """Find date ranges with no pickups between each vendor's active days."""
    daily_counts = (
        trips.filter(all_not_null("vendorid", PICKUP))
        .groupBy("vendorid", day_of(PICKUP).alias("day"))
        .count()
    )
    vendor_window = Window.partitionBy("vendorid").orderBy("day")
    next_day = lead("day").over(vendor_window)
    return daily_counts.select(
        "vendorid",
        date_add("day", 1).alias("gap_start"),
        date_sub(next_day, 1).alias("gap_end"),
        (datediff(next_day, "day") - 1).cast("long").alias("gap_days"),
        col("count").alias("trips_before"),
        lead("count").over(vendor_window).alias("trips_after"),
    ).filter(col("gap_days") > 0)
