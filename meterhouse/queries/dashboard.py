"""Dashboard reports, each registered as a temporary view and read back from it.

``meterhouse.plans.rebuild.publish_reports`` stores the same SQL as persistent warehouse views.
"""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.reports import report
from meterhouse.queries.snapshot import clean_trips
from meterhouse.sources.datasets import read_zones
from meterhouse.sources.warehouse import CLEANED_TRIPS


def demand_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, average total and revenue per day."""
    return _publish_report_view(spark, data_dir, "demand_over_time")


def trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and average total per pickup borough and day."""
    return _publish_report_view(spark, data_dir, "trips_by_borough")


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, average total and average distance per hour of day."""
    return _publish_report_view(spark, data_dir, "trips_by_hour")


def revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares, tips, tolls, fees and revenue per day."""
    return _publish_report_view(spark, data_dir, "revenue_over_time")


def payment_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, share, average tip and revenue per payment type."""
    return _publish_report_view(spark, data_dir, "payment_type_breakdown")


def avg_fare_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup boroughs by average metered fare."""
    return _publish_report_view(spark, data_dir, "avg_fare_by_borough")


def _publish_report_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    clean_trips(spark, data_dir).createOrReplaceTempView(CLEANED_TRIPS.name)
    cleaned = spark.table(CLEANED_TRIPS.name)
    report(name, cleaned, read_zones(spark, data_dir)).createOrReplaceTempView(name)
    return spark.table(name)
