"""Data quality checks that run after the mart is built and before the training table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from meterhouse.operators.cleaning import QUALITY_RULES, violates_rule, is_clean
from meterhouse.schema import CARD, DESTINATION, ORIGIN, VOIDED

# Failing these means published numbers are wrong. All other checks flag source issues and only warn.
ERROR_CHECKS = ("null_zone_id", "duplicate_zone_id", "mart_count_mismatch")
_LOOKUP_CHECKS = {
    "unmatched_pickup_zone": ORIGIN,
    "unmatched_dropoff_zone": DESTINATION,
}
WARNING_CHECKS = (*QUALITY_RULES, "unknown_payment_code", *_LOOKUP_CHECKS)

# Reconciliation metrics: the mart's trip count must equal the clean trip count.
CLEAN_TRIPS = "clean_trips"
MART_TRIPS = "mart_trips"


def get_metric_conditions() -> dict[str, Column]:
    """Return the conditions counted by :func:`compute_trip_metrics`, keyed by metric name."""
    is_known_payment = col("payment_type").between(CARD, VOIDED)
    return {rule: violates_rule(rule) for rule in QUALITY_RULES} | {
        "unknown_payment_code": is_clean() & ~is_known_payment,
        CLEAN_TRIPS: is_clean(),
    }


def compute_trip_metrics(trips: DataFrame, *keys: str) -> DataFrame:
    """Compute raw trip quality metrics in one scan, as ``keys``, ``tally``, ``zone`` and ``n``.

    Lookup checks count all clean trips by ``zone``; for other metrics, ``zone`` is null. This keeps
    the metrics additive across files and valid when the zone lookup changes.
    """
    conditions = get_metric_conditions()
    route_metrics = trips.groupBy(*keys, ORIGIN, DESTINATION).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )

    def build_metric(name: str, zone: Column, count_col: str) -> Column:
        return struct(
            lit(name).alias("tally"), zone.alias("zone"), col(count_col).alias("n")
        )

    metric_structs = array(
        *(build_metric(name, lit(None).cast("long"), name) for name in conditions),
        *(
            build_metric(name, col(zone_col), CLEAN_TRIPS)
            for name, zone_col in _LOOKUP_CHECKS.items()
        ),
    )
    metrics = route_metrics.select(*keys, inline(metric_structs))
    return metrics.groupBy(*keys, "tally", "zone").agg(F.sum("n").alias("n"))


def aggregate_check_totals(
    metrics: DataFrame, zones: DataFrame, mart: DataFrame
) -> DataFrame:
    """Return violations per check, plus the clean and mart trip counts, as ``tally`` and ``n``.

    A metric with nothing to count is either absent or has a null ``n``.
    """
    unmatched = metrics.join(zones, col("zone") == col("locationid"), "anti")
    trip_totals = unmatched.groupBy("tally").agg(F.sum("n").alias("n"))
    mart_totals = _aggregate_metrics(mart, {MART_TRIPS: F.sum("total_trips")})
    return trip_totals.union(_count_zone_violations(zones)).union(mart_totals)


def row_counts(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each named relation, computed in a single job."""
    counts = (
        df.agg(lit(name).alias("relation_name"), count("*").alias("row_count"))
        for name, df in relations.items()
    )
    return reduce(DataFrame.union, counts)


def count_subsets(df: DataFrame, subsets: Mapping[str, Column]) -> DataFrame:
    """Count filtered subsets of ``df`` in one scan, with the same schema as :func:`row_counts`."""
    counts = _aggregate_metrics(
        df, {name: count_if(condition) for name, condition in subsets.items()}
    )
    return counts.toDF("relation_name", "row_count")


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column: its position, data type, total row count and non-null count."""
    column_stats = (
        struct(
            lit(position).cast("long").alias("ordinal"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("table_rows"),
            count(name).alias("filled_rows"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _aggregate_metrics(df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    totals = df.agg(*(expr.alias(name) for name, expr in aggs.items()))
    return totals.unpivot([], list(aggs), "tally", "n")


def _count_zone_violations(zones: DataFrame) -> DataFrame:
    is_null_id = isnull("locationid")
    row_count = col("count")
    return _aggregate_metrics(
        zones.groupBy("locationid").count(),
        {
            "null_zone_id": F.sum(when(is_null_id, row_count)),
            "duplicate_zone_id": count_if(~is_null_id & (row_count > 1)),
        },
    )
