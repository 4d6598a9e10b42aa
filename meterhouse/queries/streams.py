"""Queries that run each streaming job until it has processed all available trips in the folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.ml.fare_model import PREDICTION
from meterhouse.operators.conform import conform
from meterhouse.queries.snapshot import AS_OF, load_or_train_model
from meterhouse.schema import PICKUP, ROUTE
from meterhouse.sources.datasets import (
    read_table,
    read_zones,
    stream_parquet,
    table_path,
)
from meterhouse.sources.storage import scratch_path
from meterhouse.streaming.job import StreamJob
from meterhouse.streaming.matching import DistinctTrips, RefundAlerts
from meterhouse.streaming.routing import CleanAndQuarantine, FareScoring
from meterhouse.streaming.spells import BusySpells
from meterhouse.streaming.surges import SurgeAlerts
from meterhouse.streaming.totals import DailyRevenue, MartUpsert, ZoneDemandWindows


def stream_clean_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route trips to the cleaned or quarantine table, and return a quality summary per file."""
    return _run_stream_job(spark, data_dir, CleanAndQuarantine)


def stream_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert into the mart as trips arrive."""
    return _run_stream_job(
        spark, data_dir, MartUpsert, zones=read_zones(spark, data_dir)
    )


def stream_revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue totals, updating past days for late-arriving trips."""
    return _run_stream_job(spark, data_dir, DailyRevenue)


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of clean trips."""
    return _run_stream_job(spark, data_dir, DistinctTrips)


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue per pickup zone in one-hour windows sliding every 15 minutes."""
    return _run_stream_job(spark, data_dir, ZoneDemandWindows)


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each zone's pickups into sessions of continuous activity."""
    return _run_stream_job(spark, data_dir, BusySpells)


def stream_refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each counted trip that is reversed by a refund."""
    return _run_stream_job(spark, data_dir, RefundAlerts)


def stream_live_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each hour in which a zone's pickups far exceed its baseline."""
    return _run_stream_job(spark, data_dir, SurgeAlerts)


def stream_fare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the newly landed trips with the stored fare model."""
    schema = read_table(spark, data_dir, "landed_new").schema
    trip_stream = conform(
        stream_parquet(spark, table_path(data_dir, "landed_new"), schema)
    )
    model = load_or_train_model(spark, data_dir).pipeline
    scored = FareScoring(spark, scratch_path(spark, "stream"), model, AS_OF).catch_up(
        trip_stream
    )
    file_name = col("source_file").alias("file_name")
    return scored.select(
        file_name, PICKUP, *ROUTE, "trip_distance", "total_amount", PREDICTION
    )


def _run_stream_job(
    spark: SparkSession, data_dir: str, job: type[StreamJob], **job_kwargs
) -> DataFrame:
    trip_stream = stream_parquet(spark, table_path(data_dir, "trips"))
    return job(spark, scratch_path(spark, "stream"), **job_kwargs).catch_up(trip_stream)
