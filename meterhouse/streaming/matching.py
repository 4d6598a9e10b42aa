"""Streaming deduplication and refund matching against the full trip history.

Matching rows share a pickup time, so a micro-batch is compared only with stored rows from its own
pickup months. Both sides are unioned and grouped rather than joined, so partial aggregation
collapses duplicates before the shuffle.
"""

from bisect import bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from pyspark.sql.types import BooleanType, StructType

from meterhouse.functions.predicates import all_not_null
from meterhouse.operators.audits import select_charges_and_refunds
from meterhouse.operators.cleaning import clean
from meterhouse.plans.merge import cached
from meterhouse.schema import (
    PICKUP,
    RIDE_KEY,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    pickup_first,
    struct_of,
)
from meterhouse.sources.versioned import VersionedTable
from meterhouse.streaming.job import TableJob, is_batch_pending

MAX_BROADCAST_ROWS = 2_000_000

_CHARGE_KEY = (*RIDE_KEY, "total_amount")
_ALERT_SCHEMA = StructType([TRIP_SCHEMA[key] for key in _CHARGE_KEY])
_LEDGER_SCHEMA = struct_of(_ALERT_SCHEMA, charged=BooleanType(), refunded=BooleanType())


def _union_with_stored(batch_df: DataFrame, table: VersionedTable) -> DataFrame:
    """Union the batch with its candidate matches from the table, flagged by ``is_stored``.

    The months with the fewest new rows, up to the broadcast limit, are filtered by a broadcast
    semi-join on ride key hashes. This avoids shuffling a whole month for one late-arriving trip.
    """
    row_counts = table.rows_per_stored_month(batch_df)
    months = sorted(row_counts, key=row_counts.get)
    broadcast_months = months[
        : bisect_right(
            list(accumulate(map(row_counts.get, months))), MAX_BROADCAST_ROWS
        )
    ]
    ride_hashes_df = batch_df.filter(table.month().isin(broadcast_months)).select(
        xxhash64(*RIDE_KEY).alias("ride")
    )
    stored_df = (
        table.read(broadcast_months)
        .join(
            broadcast(ride_hashes_df), xxhash64(*RIDE_KEY) == col("ride"), "left_semi"
        )
        .union(table.read(months[len(broadcast_months) :]))
        .select(*batch_df.columns)
    )
    return batch_df.withColumn("is_stored", lit(False)).union(
        stored_df.withColumn("is_stored", lit(True))
    )


@contextmanager
def _materialize_batch(
    batch_df: DataFrame, table: VersionedTable
) -> Iterator[DataFrame]:
    """Cache the batch so that :func:`_union_with_stored` does not rescan its source.

    Finding stored matches takes several passes, so the deduplicated rows are cached. They are
    spread across all shuffle partitions, so no task holds an entire decoded input split.
    If the table is empty, a single pass is enough and the batch is yielded uncached.
    """
    if not table.months:
        yield batch_df
        return
    with cached(
        batch_df.select(pickup_first(tuple(batch_df.columns))).distinct()
    ) as incoming_df:
        yield incoming_df


class DistinctTrips(TableJob):
    """Append each cleaned trip once, dropping duplicates no matter how late they arrive."""

    tables = {"trips": (TRIP_SCHEMA, PICKUP)}

    def prepare(self, trips: DataFrame) -> DataFrame:
        return clean(trips).select(*TRIP_COLUMNS)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table("trips")
        if not is_batch_pending(table, batch_id):
            return
        with _materialize_batch(batch_df, table) as incoming_df:
            by_trip = _union_with_stored(incoming_df, table).groupBy(
                *pickup_first(TRIP_COLUMNS)
            )
            table.commit(
                by_trip.agg(F.max("is_stored").alias("known")).filter("NOT known"),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the cleaned, deduplicated trips."""
        return self.table("trips").read()


class RefundAlerts(TableJob):
    """Emit one alert per refunded charge, whether the charge or the refund arrives first.

    A ledger row is appended the first time a charge or a refund is seen for a ride and amount. A
    row with both flags set becomes an alert. Alerts are committed first, to a separate table, so a
    replayed batch still sees the ledger's previous state.
    """

    tables = {"ledger": (_LEDGER_SCHEMA, PICKUP), "alerts": (_ALERT_SCHEMA, PICKUP)}

    def prepare(self, trips: DataFrame) -> DataFrame:
        transactions_df = select_charges_and_refunds(
            trips.filter(all_not_null(*RIDE_KEY))
        )
        return transactions_df.selectExpr(
            *_CHARGE_KEY, "NOT is_refund AS charged", "is_refund AS refunded"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = self.table("ledger")
        alerts = self.table("alerts")
        if not is_batch_pending(ledger, batch_id):
            return
        with (
            _materialize_batch(batch_df, ledger) as incoming_df,
            cached(
                _find_ledger_changes(_union_with_stored(incoming_df, ledger))
            ) as changes_df,
        ):
            if is_batch_pending(alerts, batch_id):
                alerts.commit(changes_df.filter("charged AND refunded"), batch_id)
            ledger.commit(changes_df, batch_id)

    def read(self) -> DataFrame:
        """Return one alert per refunded charge."""
        return self.table("alerts").read()


def _find_ledger_changes(rows: DataFrame) -> DataFrame:
    status_df = rows.groupBy(*pickup_first(_CHARGE_KEY)).agg(
        F.max("charged").alias("charged"),
        F.max("refunded").alias("refunded"),
        F.max(col("charged") & col("is_stored")).alias("was_charged"),
        F.max(col("refunded") & col("is_stored")).alias("was_refunded"),
    )
    return status_df.filter("charged != was_charged OR refunded != was_refunded")
