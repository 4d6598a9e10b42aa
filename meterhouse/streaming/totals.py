"""Streaming aggregation jobs for the mart, daily revenue and sliding-window zone demand."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampNTZType

from meterhouse.functions.money import AMOUNT_TYPE, exact_sum
from meterhouse.functions.predicates import all_not_null
from meterhouse.operators.cleaning import clean, stage_trips
from meterhouse.operators.mart import (
    MART_KEYS,
    MART_TOTALS_SCHEMA,
    finalize_mart,
    build_mart_facts,
    aggregate_mart_totals,
)
from meterhouse.operators.reports import REVENUE_SUMS, report
from meterhouse.plans.merge import upsert_totals
from meterhouse.schema import ORIGIN, PICKUP, struct_of
from meterhouse.streaming.job import TableJob, is_batch_pending

_REVENUE_SCHEMA = struct_of(
    trip_date=DateType(),
    **dict.fromkeys(REVENUE_SUMS, DoubleType()),
    total_trips=LongType(),
)
_REVENUE_STATE_PARTITIONS = 4

_WINDOW_KEYS = (ORIGIN, "window_start", "window_end")
_WINDOW_SCHEMA = struct_of(
    pulocationid=LongType(),
    window_start=TimestampNTZType(),
    window_end=TimestampNTZType(),
    total_trips=LongType(),
    total_revenue=AMOUNT_TYPE,
)


class MartUpsert(TableJob):
    """Upsert each batch's totals into the stored mart."""

    tables = {"mart": (MART_TOTALS_SCHEMA, "trip_date")}

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        super().__init__(spark, folder)
        self.zones = zones

    def prepare(self, trips: DataFrame) -> DataFrame:
        return build_mart_facts(stage_trips(trips), self.zones)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        mart = self.table("mart")
        if is_batch_pending(mart, batch_id):
            upsert_totals(mart, aggregate_mart_totals(batch), MART_KEYS, batch_id)

    def read(self) -> DataFrame:
        """Return the finalized mart."""
        return finalize_mart(self.table("mart").read())


class DailyRevenue(TableJob):
    """Run the dashboard's revenue report on the stream and overwrite its table on each batch.

    The state is one row per date, small enough to keep in Spark's state store indefinitely.
    """

    tables = {"report": (_REVENUE_SCHEMA, None)}
    output_mode = "complete"

    def start(self, trips: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        # A query has one state store per shuffle partition, fixed at query start. With thousands
        # of partitions on a cluster, each would write files every batch for just a date or two.
        trips = _with_isolated_session(trips)
        trips.sparkSession.conf.set(
            "spark.sql.shuffle.partitions", _REVENUE_STATE_PARTITIONS
        )
        return super().start(trips, **trigger)

    def prepare(self, trips: DataFrame) -> DataFrame:
        return report("revenue_over_time", clean(trips))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Write replayed batches too: each holds the full report, and Spark requires it to be consumed.
        report_table = self.table("report")
        report_table.commit(batch, batch_id, replacing=report_table.months)

    def read(self) -> DataFrame:
        """Return daily revenue by component."""
        return self.table("report").read()


class ZoneDemandWindows(TableJob):
    """Aggregate trips and revenue per pickup zone over one-hour windows sliding every 15 minutes."""

    tables = {"windows": (_WINDOW_SCHEMA, "window_start")}

    def prepare(self, trips: DataFrame) -> DataFrame:
        return (
            clean(trips)
            .filter(all_not_null(PICKUP, ORIGIN))
            .select(ORIGIN, PICKUP, "total_amount")
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        windows = self.table("windows")
        if is_batch_pending(windows, batch_id):
            bucket_start = window(PICKUP, "15 minutes")["start"].alias("quarter")
            totals = (
                batch.groupBy(ORIGIN, bucket_start)
                .agg(
                    count("*").alias("trips"),
                    exact_sum("total_amount").alias("revenue"),
                )
                .withColumn("window", window("quarter", "60 minutes", "15 minutes"))
                .selectExpr(
                    "*", "window.start AS window_start", "window.end AS window_end"
                )
                .groupBy(*_WINDOW_KEYS)
                .agg(
                    F.sum("trips").alias("total_trips"),
                    F.sum("revenue").alias("total_revenue"),
                )
            )
            upsert_totals(windows, totals, _WINDOW_KEYS, batch_id)

    def read(self) -> DataFrame:
        """Return every window with at least one pickup, including those still open."""
        revenue = col("total_revenue").cast("double")
        return self.table("windows").read().withColumn("total_revenue", revenue)


def _with_isolated_session(df: DataFrame) -> DataFrame:
    """Return the DataFrame bound to a new session initialized with the caller's configuration."""
    spark = df.sparkSession
    view_name = f"handover_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
