"""Incremental sessionization of pickups by zone, with support for out-of-order trips."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    count_if,
    lit,
    sequence,
    window,
)
from pyspark.sql.types import LongType, TimestampNTZType

from meterhouse.functions.clock import month_number
from meterhouse.functions.money import AMOUNT_TYPE, exact_sum
from meterhouse.functions.predicates import all_not_null
from meterhouse.operators.cleaning import clean
from meterhouse.plans.merge import cached
from meterhouse.schema import ORIGIN, PICKUP, struct_of
from meterhouse.sources.versioned import VersionedTable
from meterhouse.streaming.job import TableJob, is_batch_pending

MAX_GAP = timedelta(minutes=15)

_SESSION_SCHEMA = struct_of(
    pulocationid=LongType(),
    spell_start=TimestampNTZType(),
    spell_end=TimestampNTZType(),
    total_trips=LongType(),
    total_revenue=AMOUNT_TYPE,
)


class BusySpells(TableJob):
    """Maintain each zone's sessions: sequences of pickups at most 15 minutes apart.

    A late-arriving trip may extend a stored session or merge two, which are then replaced.
    """

    tables = {"spells": (_SESSION_SCHEMA, "spell_start", "spell_end")}

    def prepare(self, trips: DataFrame) -> DataFrame:
        return (
            clean(trips)
            .filter(all_not_null(PICKUP, ORIGIN))
            .select(ORIGIN, PICKUP, "total_amount")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table("spells")
        if not is_batch_pending(table, batch_id):
            return
        if not table.months:
            table.commit(_merge_sessions(_build_partial_sessions(batch_df)), batch_id)
            return
        with cached(_build_partial_sessions(batch_df)) as incoming_df:
            months = table.months_touched(_read_adjacent_sessions(table, incoming_df))
            merged_df = _merge_sessions(incoming_df.unionByName(table.read(months)))
            table.commit(merged_df, batch_id, replacing=months)

    def read(self) -> DataFrame:
        """Return all sessions, including the latest one in each zone."""
        revenue = col("total_revenue").cast("double")
        return self.table("spells").read().withColumn("total_revenue", revenue)


def _build_partial_sessions(pickups_df: DataFrame) -> DataFrame:
    """Pre-aggregate to one session per zone and 15-minute window (at most 96 per zone per day)."""
    time_window = window(PICKUP, f"{MAX_GAP.seconds} seconds")
    return (
        pickups_df.groupBy(time_window["start"], ORIGIN)
        .agg(
            F.min(PICKUP).alias("spell_start"),
            F.max(PICKUP).alias("spell_end"),
            count("*").alias("total_trips"),
            exact_sum("total_amount").alias("total_revenue"),
        )
        .select(*_SESSION_SCHEMA.names)
    )


def _read_adjacent_sessions(table: VersionedTable, incoming_df: DataFrame) -> DataFrame:
    """Read stored sessions within ``MAX_GAP`` of a month with new pickups, whenever they started.

    The manifest records each partition's latest end month, so distant partitions are pruned.
    """
    batch_months = [
        month for (month,) in incoming_df.select(table.month()).distinct().collect()
    ]
    candidate_months = {
        start_month
        for start_month, end_month in table.reach.items()
        if any(start_month - 1 <= month <= end_month + 1 for month in batch_months)
    }
    month_range = sequence(
        month_number(col("spell_start") - lit(MAX_GAP)),
        month_number(col("spell_end") + lit(MAX_GAP)),
    )
    return table.read(candidate_months).filter(
        arrays_overlap(month_range, lit(batch_months).cast("array<bigint>"))
    )


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge sessions in the same zone that overlap or are at most ``MAX_GAP`` apart."""
    zone_window = Window.partitionBy(ORIGIN).orderBy("spell_start", "spell_end")
    prev_max_end = F.max("spell_end").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_gap", col("spell_start") > prev_max_end + lit(MAX_GAP)
        )
        .withColumn("spell", count_if("after_gap").over(zone_window))
        .groupBy(ORIGIN, "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("total_trips").alias("total_trips"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )
